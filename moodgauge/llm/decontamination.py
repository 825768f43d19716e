"""Benchmark items that leaked into documents, found by SimHash over windows of each item's own size.

A window of a document can only reach the similarity threshold if it shares a five-word shingle with
the item. Shared shingles therefore say where in a document which item could lie; at each such place a
window as long as the item gets a 64-bit SimHash of its words. Fingerprints are cut into one more
block than the radius has bits, so a window within the radius of its item agrees with it in a whole block
and meets it in a join on blocks. Pairs within the radius are confirmed by the exact similarity of their weighted
shingles (weights are counts).

Words are compared in lower case. Defined cases: NULL or empty texts match nothing; items of fewer
than five words have no shingle and are found where a document has exactly their words; rows that share an id count as one document; repeated items
are reported each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.words import MIN_SIMILARITY, SHINGLE_WORDS, bind, window_hashes, words
from moodgauge.sources.scratch import small_side, stored

RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
# Rows of a broadcast table here are a few dozen bytes.
MAX_BROADCAST_ROWS = 500_000
BITS = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]


def hashed_words(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def simhash(hashes: Column) -> Column:
    """A fingerprint whose bits are set where most words' hashes have them set."""
    return F.aggregate(F.array(*[F.lit(b).cast("long") for b in BITS]), F.lit(0).cast("long"), lambda found, bit: F.when(
        2 * F.size(F.filter(hashes, lambda h: h.bitwiseAND(bit) != 0)) > F.size(hashes), found.bitwiseOR(bit)).otherwise(found))


def weighted_shingles(hashes: Column) -> Column:
    """The shingles, with repeated ones told apart by their number."""
    return bind(window_hashes(hashes, SHINGLE_WORDS), lambda s: F.transform(s, lambda x, i: F.xxhash64(
        x, F.size(F.filter(F.slice(s, F.lit(1), i), lambda y: y == x)))))


def blocks(fingerprint: Column) -> Column:
    """(number, value) of each block of a fingerprint."""
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS)
                              .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value")) for i in range(RADIUS + 1)])


def short_leaks(docs: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``find_leaks`` for items too short for a shingle, by number of words: exact runs of their words."""
    for n_words in sorted(r["n"] for r in items.select(F.size("hashes").alias("n")).distinct().collect()):
        wanted = items.filter(F.size("hashes") == n_words).select("item_id", F.xxhash64("hashes").alias("run"))
        runs = docs.select("doc_id", F.posexplode(bind(hashed_words(F.col("text")), lambda h: window_hashes(h, n_words))).alias("at", "run"))
        yield (runs.join(small_side(wanted, MAX_BROADCAST_ROWS), "run").groupBy("doc_id", "item_id").agg(F.min("at").alias("first_word"))
               .select("doc_id", "item_id", "first_word", F.lit(n_words).alias("n_words"), F.lit(1.0).alias("similarity")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): each item found in each document, at its best place."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    all_items = stored(benchmark.select(F.col(item_id).alias("item_id"), hashed_words(F.col(item_text)).alias("hashes"))
                       .filter(F.size("hashes") > 0), "items")
    items = all_items.filter(F.size("hashes") >= SHINGLE_WORDS)

    item_shingles = items.select("item_id", F.size("hashes").alias("n_words"), F.posexplode(window_hashes(F.col("hashes"), SHINGLE_WORDS)).alias("item_at", "shingle"))
    shingles = docs.select("doc_id", F.posexplode(bind(hashed_words(F.col("text")), lambda h: window_hashes(h, SHINGLE_WORDS))).alias("at", "shingle"))
    places = stored(shingles.join(small_side(item_shingles, MAX_BROADCAST_ROWS), "shingle")
                    .select("doc_id", "item_id", "n_words", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word")).distinct()
                    .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n_words", "first_word")).alias("places"))
                    .withColumnRenamed("doc_id", "found_id"), "places")

    found = docs.join(small_side(places, MAX_BROADCAST_ROWS // 10), F.col("doc_id").eqNullSafe(F.col("found_id")))
    cut = bind(hashed_words(F.col("text")), lambda h: F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["n_words"].alias("n_words"), p["first_word"].alias("first_word"), F.slice(h, p["first_word"] + 1, p["n_words"]).alias("hashes"))))
    windows = (found.select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")
               .withColumn("fingerprint", simhash(F.col("hashes"))))
    prints = items.select("item_id", F.col("hashes").alias("item_hashes"), simhash(F.col("hashes")).alias("item_fingerprint"))
    close = (windows.withColumn("b", F.explode(blocks(F.col("fingerprint")))).select("*", "b.*").drop("b")
             .join(prints.withColumn("b", F.explode(blocks(F.col("item_fingerprint")))).select("*", "b.*").drop("b"), ["item_id", "block", "value"])
             .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
             .dropDuplicates(["doc_id", "item_id", "first_word", "fingerprint"]))
    a, b = weighted_shingles(F.col("hashes")), weighted_shingles(F.col("item_hashes"))
    shared = F.size(F.array_intersect("a", "b"))
    leaks = (close.withColumns({"a": a, "b": b}).withColumn("similarity", shared / (F.size("a") + F.size("b") - shared))
             .filter(F.col("similarity") >= MIN_SIMILARITY).groupBy("doc_id", "item_id")
             .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best"))
             .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity"))
    return reduce(DataFrame.union, short_leaks(docs, all_items.filter(F.size("hashes") < SHINGLE_WORDS)), leaks)
