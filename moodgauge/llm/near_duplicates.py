"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles. Hashed darts are thrown at a region as wide
as each shingle's count; every dart has a rank and a coordinate, and the earliest dart of each
coordinate is kept. Two documents agree in a coordinate with the probability of their weighted
similarity. The signature costs a number of darts that hardly depends on the text's length.

Coordinates are joined in bands. Within a band's bucket every document is compared with one centre,
which differs from band to band, so that a group of copies costs as many comparisons as it has
members. Where a bucket still holds different classes, every document outside its largest class is compared
with all others of the bucket, so no link between two classes that the bands can find is missed, and unrelated
documents are compared only where they share a bucket. That is done in blocks of bounded size, spread over tasks: a block counts the shingles
its documents share by multiplying matrices. Every link is confirmed by the exact similarity; classes are the
connected components of the links.

Defined cases: documents with equal texts are always one class; a NULL text is a class of its own;
a text of fewer than five words is one shingle, and a text without words only equals itself; rows
that share an id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.components import connected_components
from moodgauge.llm.hashing import mix, numbered, shingle_hashes, word_hashes
from moodgauge.llm.token_ids import slices_by_bytes, string_buffers
from moodgauge.llm.words import MIN_SIMILARITY, SHINGLE_WORDS
from moodgauge.sources.scratch import stored

COORDINATES = 100
BAND = 4
BATCH_BYTES = 4 << 20
# Of 100 coordinates, a pair of similarity 0.8 agrees in fewer than 60 once in a million times.
MIN_AGREEMENT = 60
# A block compares two chunks of about this many shingles and documents at most.
CHUNK_ITEMS = 1 << 18
CHUNK_DOCUMENTS = 1024
# Shingles counted by one multiplication.
SLICE_ITEMS = 4096


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbered shingles of each text and the text each belongs to."""
    words, bounds = word_hashes(*string_buffers(texts))
    shingles, text = shingle_hashes(words, bounds, SHINGLE_WORDS)
    return numbered(shingles, text), text


def dart_signatures(items: np.ndarray, text: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One row per text with the earliest dart of each coordinate; 0 where a text has no items."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    earliest = np.full(texts * coordinates, none, np.uint64)
    sizes = np.bincount(text, minlength=texts)
    # Darts up to this rank leave a coordinate empty in one text of twenty; those go on further.
    limit = (np.log(coordinates) + 3) / np.maximum(sizes, 1)
    while len(items):
        item, owner, rank, throw = items, text, np.zeros(len(items)), 0
        while len(item):
            dart = mix(item + np.uint64(0xD1B54A32D192ED03 * (throw + 1) % 2**64))
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53) / coordinates
            inside = rank <= limit[owner]
            item, owner, rank, dart, throw = item[inside], owner[inside], rank[inside], mix(dart[inside]), throw + 1
            place = owner * coordinates + (dart >> np.uint64(32)).astype(np.int64) % coordinates
            order = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(earliest, place, order | (dart & np.uint64(0xFFFFFFFF)))
        unfinished = (earliest == none).reshape(texts, coordinates).any(axis=1) & (sizes > 0)
        limit = limit * 3
        again = unfinished[text]
        items, text = items[again], text[again]
    earliest[earliest == none] = 0
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32).reshape(texts, coordinates)


def sketch(docs: DataFrame) -> DataFrame:
    """(id, copy, signature): ``copy`` is equal for equal texts; the signature is NULL for a text without words."""
    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                items, text = elements(part.column("text"))
                rows = dart_signatures(items, text, len(part))
                empty = np.bincount(text, minlength=len(part)) == 0
                values = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * COORDINATES), pa.array(rows.ravel()), mask=pa.array(empty))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copy"), values], ["id", "copy", "signature"])

    copy = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    return docs.select("id", copy.alias("copy"), "text").mapInArrow(signatures, "id long, copy string, signature array<int>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, items): each text's numbered shingles."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                items, text = elements(part.column("text"))
                ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(items.view(np.int64)))], ["id", "items"])

    return docs.select("id", "text").mapInArrow(sets, "id long, items array<long>")


def agreement(a: Column, b: Column) -> Column:
    """In how many coordinates two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact weighted similarity reaches the threshold."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return both.filter(shared >= MIN_SIMILARITY * (F.size("items_a") + F.size("items_b") - shared)).select("a", "b")


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, class_id) for every row; a class is named by its least document id."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(sketch(docs), "sketches")
    # One document stands for all with the same text.
    texts = stored(sketches.groupBy("copy").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "signature")).alias("first"))
                   .select("copy", "first.id", "first.signature"), "texts")

    bands = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1)),
                        lambda i: F.xxhash64(i, F.slice("signature", i * BAND + 1, F.lit(BAND))))
    places = texts.filter("signature is not null").select("id", F.explode(bands).alias("band"))
    centres = (places.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "id"), "id")).getField("id").alias("centre"),
                                          F.count("*").alias("n")).filter("n > 1").drop("n"))
    members = stored(places.join(centres, "band"), "buckets")

    signatures = texts.select("id", "signature")
    sets = stored(shingle_sets(docs.join(members.select("id").distinct(), "id", "left_semi")), "shingles")
    compared = stored(ordered_pairs(members.filter("id <> centre"), "id", "centre"), "pairs")
    links = stored(similar(plausible(compared, signatures), sets), "links")
    missing = stored(links_between_classes(members, connected_components(links), sets), "links")
    classes = connected_components(links.union(missing))

    named = texts.select("copy", "id").join(classes, "id", "left").select("copy", F.coalesce("component", "id").alias("class_id"))
    return sketches.select(F.col("id").alias("doc_id"), "copy").join(named, "copy").select("doc_id", "class_id")


def ordered_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def plausible(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs whose signatures allow the similarity asked for."""
    return (pairs.join(signatures.withColumnsRenamed({"id": "a", "signature": "sa"}), "a")
            .join(signatures.withColumnsRenamed({"id": "b", "signature": "sb"}), "b")
            .filter(agreement(F.col("sa"), F.col("sb")) >= MIN_AGREEMENT).select("a", "b"))


def links_between_classes(members: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes which belong together within a bucket (``band``) of ``members``."""
    placed = stored(members.select("id", F.col("band").alias("group")).join(classes, "id", "left")
                    .join(sets.select("id", F.size("items").alias("size")), "id")
                    .select("id", "group", F.coalesce("component", "id").alias("class"), "size"), "groups")
    per_class = placed.groupBy("group", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    groups = per_class.groupBy("group").agg(
        F.max(F.struct("n", "size", "class")).alias("home"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.count("*").alias("classes")).filter("classes > 1 and n > 2")  # two documents were compared before

    def chunks(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / CHUNK_DOCUMENTS), F.ceil(size / CHUNK_ITEMS), F.lit(1)).cast("long")

    # Chunks of the documents outside the largest class come first; those of that class are not compared with each other.
    whole = chunks(F.col("n"), F.col("size")) == 1
    outside = F.when(whole, 1).otherwise(chunks(F.col("n") - F.col("home.n"), F.col("size") - F.col("home.size")))
    inside = F.when(whole, 0).otherwise(chunks(F.col("home.n"), F.col("home.size")))
    groups = groups.select("group", F.col("home.class").alias("home"), outside.alias("outside"), inside.alias("inside"))
    at_home = (F.col("class") == F.col("home")) & (F.col("inside") > 0)
    chunk = F.when(at_home, F.col("outside") + F.pmod(F.xxhash64("id"), F.col("inside"))).otherwise(
        F.pmod(F.xxhash64("id"), F.col("outside")))
    others = F.sequence(F.lit(0).cast("long"), F.when(at_home, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1)
    blocks = (placed.join(groups, "group").withColumn("chunk", chunk).withColumn("other", F.explode(others))
              .select("id", "group", "class", "chunk", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")))
    return (blocks.join(sets, "id").groupBy("group", "first", "second")
            .applyInArrow(links_of_block, "a long, b long"))


def links_of_block(block: pa.Table) -> pa.Table:
    """Links between the block's two chunks, or within its only one, that join different classes; one link for each two joined."""
    block = block.combine_chunks()
    ids, classes, chunk = (block.column(c).to_numpy() for c in ("id", "class", "chunk"))
    lists = pa.concat_arrays(block.column("items").chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, item, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # What only one document has cannot be shared.
    common = times[item] > 1
    number = np.cumsum(times > 1) - 1
    owner, item = owner[common], number[item[common]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]

    left, right = np.flatnonzero(chunk == chunk.min()), np.flatnonzero(chunk == chunk.max())
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((times > 1).sum()), SLICE_ITEMS):
        begin, end = np.searchsorted(item, [start, start + SLICE_ITEMS])
        has = np.zeros((len(ids), int(item[end - 1]) - start + 1), np.float32)
        has[owner[begin:end], item[begin:end] - start] = 1
        shared += has[left] @ has[right].T
    linked = shared >= MIN_SIMILARITY * (sizes[left][:, None] + sizes[right][None, :] - shared.astype(np.float64))

    classes, found = classes.copy(), []
    for row, near in zip(left, linked):
        near = right[near]
        joined, first = np.unique(classes[near], return_index=True)
        new = joined != classes[row]
        if new.any():
            found += [(ids[row], ids[other]) for other in near[first[new]]]
            classes[np.isin(classes, joined[new])] = classes[row]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
