"""Whole-table jobs over the corpus tables, each a short summary of one operator's real output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.llm import packing, quality, sharding, token_store, warc
from moodgauge.llm.alignment import align_documents
from moodgauge.llm.decontamination import find_leaks
from moodgauge.llm.language_model import score_documents
from moodgauge.llm.near_duplicates import near_duplicate_classes
from moodgauge.llm.page_text import extract_page_text
from moodgauge.llm.quality_model import score_quality
from moodgauge.llm.repeats import remove_repeats
from moodgauge.sources.scratch import scratch_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into an ORC token store and index what is read back."""
    path = scratch_dir(spark, "tokens") + "/store"
    token_store.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.token_index(token_store.read_tokens(spark, path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return quality.judge_quality(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold for each."""
    path = scratch_dir(spark, "warc") + "/archive"
    warc.write_captures(table(spark, data_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    stated = F.regexp_extract(F.col("metadata.payload").cast("string"), r"payload-bytes: (\d+)", 1).cast("long")
    is_response = F.col("response.record_type") == "response"
    return captures.select(
        F.col("capture_id").cast("long").alias("page_id"),
        F.when(is_response, F.octet_length("response.payload").cast("long")).otherwise(stated).alias("payload_bytes"),
        F.when(is_response, F.sha1("response.payload"))
        .otherwise(F.regexp_replace("response.payload_digest", "^sha1:", "")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.when(~is_response, warc.capture_of(F.col("response.refers_to")).cast("long")).alias("refers_to"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 16, which hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_documents(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "placement.shard", "placement.slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of the training documents."""
    return score_documents(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_page_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


# Labels of every fifth document, by a checksum of its id, are kept for judging the quality scores.
QUALITY_FOLDS = 5
# Documents below this score are predicted to be bad.
GOOD_SCORE = 0.3


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's learned quality score; labels of held-out documents are never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % QUALITY_FOLDS == 0
    scores = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens by a byte-level vocabulary line up with its sentence pieces."""
    return align_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
