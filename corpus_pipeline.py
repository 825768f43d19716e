"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, data_dir) and works on all documents that the one before it kept:

1. quality: documents that fail the rules, or come from a host that mostly does, go.
2. near_duplicates: of every class of near copies the document with the least id stays.
3. repeated_text: passages that repeat earlier text are cut out of the documents.
4. decontamination: documents that hold a benchmark item go.
5. packing: what is left is tokenised and packed into training sequences.

All but the last return the columns of the documents. ``run`` writes each stage's rows to the shared
folder, so that a later stage never computes an earlier one again. A stage's result must be written before the
next stage starts: that removes the intermediate tables the last one worked with, which take more room than the rows.

Defined cases: NULL and empty texts fail the quality rules; rows that repeat another row are near copies of
it and only one stays; a document without an id gets one made from its text, above all usual ids; extra columns are dropped at the start; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.llm.decontamination import find_leaks
from moodgauge.llm.near_duplicates import near_duplicate_classes
from moodgauge.llm.packing import pack_documents
from moodgauge.llm.quality import judge_quality
from moodgauge.llm.queries import table, tokenizer_file
from moodgauge.llm.repeats import remove_repeats
from moodgauge.llm.words import SHINGLE_WORDS
from moodgauge.sources.scratch import remove_scratch, scratch_made, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_left_behind: list[str] = []


def stage(work: Stage) -> Stage:
    """Let ``work`` begin by removing the intermediate tables of the stage before it."""
    @wraps(work)
    def start(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_scratch(spark, _left_behind)
        _left_behind.clear()
        with scratch_made() as made:
            result = work(spark, docs, data_dir)
        _left_behind.extend(made)
        return result

    return start


@stage
def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return judge_quality(docs.select(COLUMNS)).filter("quality.kept").select(COLUMNS)


@stage
def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    classes = near_duplicate_classes(docs)
    others = classes.filter("doc_id is null or doc_id <> class_id").select(F.col("doc_id").alias("other")).distinct()
    kept = docs.select(COLUMNS).join(others, F.col("doc_id").eqNullSafe(F.col("other")), "left_anti")
    # Rows that share an id are one document, of which one row stays.
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "lang", "source", "n_chars"))
    return kept.withColumn("row", F.row_number().over(first)).filter("row = 1").select(COLUMNS)


@stage
def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cut = remove_repeats(docs, cut_characters=False).select(F.col("doc_id").alias("cut_id"), F.col("kept").cast("string").alias("left"))
    return (docs.select("doc_id", "lang", "source").join(cut, F.col("doc_id").eqNullSafe(F.col("cut_id")))
            .filter("left <> ''")
            .select("doc_id", F.col("left").alias("text"), "lang", "source", F.length("left").cast("long").alias("n_chars")))


@stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    # An item of a few words says nothing about a document that has them too.
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).filter(F.col("n_words") >= SHINGLE_WORDS).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.select(COLUMNS).join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")


@stage
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_text", without_repeats),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, work in STAGES:
        docs = stored(work(spark, docs, data_dir), name)
    return docs
