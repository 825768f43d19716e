"""Token ids of a corpus as ORC files that can be read by document, by file and by stripe.

Documents are range-partitioned and sorted by id, so each file holds one range of ids. ORC
stores the ids with integer run-length encoding, keeps minimum, maximum and a Bloom filter of the
document ids per stripe and row group, and lets each stripe be read by its own task. A reader that asks
for some documents skips the rest by those statistics.

Columns of the store: ``doc_id``, ``file`` (number of the range, ascending), ``first`` (ids of the
documents before it in the same range) and ``tokens``.

Defined cases: NULL or empty text has the end id alone; NULL ids come first; documents that share an
id are ordered by their text; an empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge.llm.token_ids import piece_encoder, read_tokenizer, slices_by_bytes

STORE_SCHEMA = "doc_id long, file int, first long, tokens array<int>"
STRIPE_BYTES = 64 << 20
ROW_GROUP = 10_000


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every whole text and write the ids, one file per range of document ids."""
    tokenizer = read_tokenizer(tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoder, file, before = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.full(len(part), file, np.int32)),
                     pa.array(before + bounds[:-1]), tokens], ["doc_id", "file", "first", "tokens"])
                before += int(bounds[-1])

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, STORE_SCHEMA).write
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROW_GROUP)
     .option("orc.bloom.filter.columns", "doc_id").option("compression", "zstd").mode("append").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of some documents; the filter reaches the stripes' statistics."""
    store = spark.read.schema(STORE_SCHEMA).orc(path)
    return store if doc_ids is None else store.filter(F.col("doc_id").isin(doc_ids))


def token_index(store: DataFrame) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            bounds = np.asarray(tokens.offsets).tolist()
            raw = memoryview(np.ascontiguousarray(np.asarray(tokens.values), "<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file", "first")),
                 pa.array(np.diff(np.asarray(tokens.offsets)).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "file", "first", "n_tokens", "ids_crc32"])

    documents = store.mapInArrow(digest, "doc_id long, file int, first long, n_tokens long, ids_crc32 long")
    # One row per file: the running total over them is short, whatever the size of the corpus.
    totals = store.groupBy("file").agg(F.max(F.col("first") + F.size("tokens")).alias("total"))
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
