"""Hard negatives by an inverted multi-index: vectors of another label that score close to, but below, a positive.

Vectors are cut in two halves, and each half has its codebook. A pair of codewords is a cell that lists
its vectors. A query can bound its product with every half near a codeword by the codeword and its radius, so
the sum of two half bounds is never below the score of any vector in a cell. A heap visits the cells in the
order of these sums and stops as soon as what it has found is certain: no cell left can hold a better one.

The vectors are dealt into parts of bounded size, each with a multi-index of its own over the shared codebooks.
Blocks of queries meet all parts, and the best of all parts are kept. Results are exact: codebooks learned from a
bounded sample only decide how many cells are visited. Where vectors have no clear halves, that is most of them.

Defined cases: rows without a label or with a missing, infinite or NaN component take no part; a vector shorter
than others counts as 0 from there on; ties go to the smaller id; of rows that share an id only the least by label
and vector counts; extra columns are ignored; an empty table gives an empty result. Products are exact while they
stay below 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.sources.scratch import stored

CODEWORDS = 12
CODEBOOK_SAMPLE = 10_000
CODEBOOK_ROUNDS = 8
PART_ROWS = 32_768
BLOCK_QUERIES = 4_096
# Vectors scored at once; grows while a search goes on.
FIRST_ROWS = 512


def learn_codebook(halves: np.ndarray, size: int = CODEWORDS) -> np.ndarray:
    """Centres of ``halves`` by Lloyd's rounds, from evenly spaced rows."""
    centres = halves[np.linspace(0, len(halves) - 1, min(size, len(halves))).astype(int)]
    for _ in range(CODEBOOK_ROUNDS):
        near = nearest(halves, centres)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(near, column, len(centres)) for column in halves.T], axis=1)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * halves @ centres.T).argmin(axis=1)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, filled up with 0."""
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    rows = np.zeros((len(vectors), width))
    rows[np.repeat(np.arange(len(vectors)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return rows


class MultiIndex:
    """The cells of one part of the vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, half = codebooks, codebooks[0].shape[1]
        self.halves = slice(0, half), slice(half, None)
        codes = [nearest(vectors[:, side], book) for side, book in zip(self.halves, codebooks)]
        self.radii = []
        for side, book, code in zip(self.halves, codebooks, codes):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(vectors[:, side] - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels = ids[order], labels[order]
        # Sums of whole numbers below 2**24 are exact in single precision, at half the memory.
        small = (vectors**2).sum(axis=1).max(initial=0) < 2**24
        self.vectors = vectors[order].astype(np.float32 if small else np.float64)
        self.small = small
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, end) of every cell with vectors, by falling bound of the query's score with any of them."""
        bounds = [book @ query[side] + np.linalg.norm(query[side]) * radius
                  for side, book, radius in zip(self.halves, self.codebooks, self.radii)]
        orders = [np.argsort(-bound) for bound in bounds]
        first, second = ([(b, c) for b, c in zip(bound[order].tolist(), order.tolist()) if b > -np.inf] for bound, order in zip(bounds, orders))
        width = len(self.codebooks[1])
        heap = [(-first[0][0] - second[0][0], 0, 0)] if first and second else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i][1] * width + second[j][1]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i][0] - second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1][0] - second[0][0], i + 1, 0))

    def search(self, number: int, label: int, same: bool, query: np.ndarray, windows: np.ndarray, count: int) -> list[np.ndarray]:
        """Per window (least score, greatest score), the rows and scores of the first ``count`` vectors in it.

        Only vectors of the same label (or of another, if not ``same``) and with another id take part.
        """
        exact = query.astype(self.vectors.dtype) if self.small and (query**2).sum() < 2**24 else query.astype(np.float64)
        low, high = windows[:, 0].min(), windows[:, 1].max()
        rows, scores = [np.empty(0, np.int64)], [np.empty(0)]
        waiting, size, wanted = [], 0, FIRST_ROWS
        # Rounding may put a bound slightly below the score it bounds.
        slack = 1 + 1e-9 * np.linalg.norm(query) * max(r.max(initial=0) for r in self.radii)

        def look() -> None:
            chosen = np.concatenate([np.arange(a, b) for a, b in waiting])
            chosen = chosen[((self.labels[chosen] == label) == same) & (self.ids[chosen] != number)]
            found = (self.vectors[chosen] @ exact).astype(np.float64)
            inside = (found >= low) & (found <= high)
            rows.append(chosen[inside])
            scores.append(found[inside])

        for bound, start, end in self.cells(query):
            if size >= wanted:
                look()
                waiting, size, wanted = [], 0, 2 * wanted
                found = np.concatenate(scores)
                # A window is certain once it is full of scores that no cell left can reach.
                if all(bound + slack < least or np.count_nonzero((found > bound + slack) & (found <= most)) >= count for least, most in windows):
                    break
            waiting.append((start, end))
            size += end - start
        if waiting:
            look()
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        order = np.lexsort((self.ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        first = np.searchsorted(-scores, -windows[:, 1]).tolist()
        last = np.searchsorted(-scores, -windows[:, 0], side="right").tolist()
        return [np.stack([rows[a:min(a + count, b)], scores[a:min(a + count, b)]]) for a, b in zip(first, last)]


def search_parts(pairs: Iterable[pa.RecordBatch], codebooks: list[np.ndarray], same: bool, count: int) -> Iterable[pa.RecordBatch]:
    """The best of each part for each query: rows of a part of the vectors beside a block of queries."""
    width = sum(book.shape[1] for book in codebooks)
    last, index = None, None
    for batch in pairs:
        for row in range(len(batch)):
            part = batch.column("part")[row].as_py()
            if part != last:
                members = batch.column("members")[row].values
                ids, first = np.unique(members.field("id").to_numpy(), return_index=True)
                index = MultiIndex(ids, members.field("label").to_numpy()[first], matrix(members.field("vector"), width)[first], codebooks)
                last = part
            queries = batch.column("queries")[row].values
            vectors = matrix(queries.field("vector"), width)
            found = []
            for number, label, query, windows in zip(queries.field("id").to_pylist(), queries.field("label").to_pylist(), vectors,
                                                     queries.field("windows").to_pylist()):
                limits = np.array([(w["low"], w["high"]) for w in windows])
                for window, (rows, scores) in zip(windows, index.search(number, label, same, query, limits, count)):
                    found += [(number, window["positive"], other, score) for other, score in zip(index.ids[rows.astype(np.int64)].tolist(), scores.tolist())]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in ([int(x) if x is not None else None for x in c] for c in columns)],
                                             ["anchor_id", "positive_id", "found_id", "score"])


FOUND = "anchor_id long, positive_id long, found_id long, score long"


def first_of(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows per key by falling score, then by id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``low`` to ``high`` percent of the positive.

    Scores are inner products of the vectors in whole numbers, ``floor(scale * x)`` of each component.
    """
    values = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.filter(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.col(vec_id).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector"),
        is_anchor.alias("anchor")), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    if not size.anchors or not size.width:
        return vectors.sparkSession.createDataFrame([], NEGATIVES)
    share = CODEBOOK_SAMPLE / size.rows
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(1_000_000 * share)).select("id", "vector").toArrow().sort_by("id")
    width = max(size.width, 2)
    known = matrix(sample.column("vector").combine_chunks(), width)
    codebooks = [learn_codebook(half) for half in np.split(known, [width // 2], axis=1)]

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(2 * cores, -(-size.rows // PART_ROWS))
    dealt = lambda df, into, name: df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(into)))
    members = stored(dealt(rows, parts, "part").repartition(parts, "part").groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("members")), "parts")
    anchors = rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    blocks = -(-size.anchors // BLOCK_QUERIES)

    def search(queries: DataFrame, same: bool, count: int) -> DataFrame:
        gathered = stored(dealt(queries, blocks, "block").groupBy("block").agg(
            F.collect_list(F.struct("id", "label", "vector", "windows")).alias("queries")).select("queries"), "queries")
        # Every query has to meet every part: both sides are few rows of bounded size.
        return members.crossJoin(gathered).mapInArrow(partial(search_parts, codebooks=codebooks, same=same, count=count), FOUND)

    window = lambda least, most, positive: F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"), positive.alias("positive"))
    anything = window(F.lit("-inf"), F.lit("inf"), F.lit(None).cast("long"))
    best = stored(first_of(search(anchors.withColumn("windows", F.array(anything)), True, positives), ["anchor_id"], positives)
                  .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # A window's limits as whole numbers, so that no rounding moves them.
    score = F.col("positive_score")
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(window(F.ceil(low * score / 100), F.floor(high * score / 100), F.col("positive_id"))).alias("windows"))
    found = first_of(search(anchors.join(windows, "id"), False, negatives), ["anchor_id", "positive_id"], negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
