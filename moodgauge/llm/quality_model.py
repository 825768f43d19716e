"""A learned quality score: gradient-boosted trees over statistics of a document's text.

Every text is read once and becomes a row of statistics. Trees are grown on histograms: each statistic
is cut into bins at quantiles of the labelled rows, and a split is chosen from sums per bin. The
finished trees are flattened into arrays of one row a tree, so that scoring walks all documents of a
batch down a tree at once.

At most about ``max_labels`` labelled rows are learned from, chosen by a hash of their ids; all documents
are scored.

Defined cases: a NULL text is an empty one, and an empty text has a score like any other; rows that
share an id are scored one by one; labels other than 0 and 1 are ignored; without a label to learn from every score is one half; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.hashing import BYTE_VALUES, SEPARATORS, run_hashes, shingle_hashes, word_hashes
from moodgauge.llm.token_ids import slices_by_bytes, string_buffers
from moodgauge.sources.scratch import stored

BATCH_BYTES = 4 << 20
MAX_LABELS = 40_000
TREES, DEPTH, BINS, STEP = 80, 5, 64, 0.15
# A leaf's values are drawn towards 0 as by this much evidence; a split must keep this much on both sides.
LEAF_PRIOR, MIN_EVIDENCE = 1.0, 2.0

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
# Kinds of bytes whose share of a text is measured: letters, capitals, digits, punctuation, symbols, non-ASCII, white space.
_KINDS = [_LETTER | (_BYTES >= 128), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
          np.isin(_BYTES, list(b".,;:!?'\"()-")), np.isin(_BYTES, list(b"#*$%&|<>{}[]=_~^@\\/+")), _BYTES >= 128, SEPARATORS]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def repeats(items: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many items repeat an earlier one, and how often the commonest occurs."""
    order = np.lexsort((items, text))
    items, text = items[order], text[order]
    first = np.ones(len(items), bool)
    first[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1])
    sizes = np.diff(np.append(np.flatnonzero(first), len(items)))
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, text[first], sizes)
    return np.bincount(text[~first], minlength=texts), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text."""
    data, offsets = string_buffers(texts)
    number = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = [per_text(kind[data], offsets) / size for kind in _KINDS]

    words, bounds = word_hashes(data, offsets, fold_case=True)
    counts = np.diff(bounds)
    some = np.maximum(counts, 1)
    text = np.repeat(np.arange(number), counts)
    repeated, commonest = repeats(words, text, number)
    runs, run_text = shingle_hashes(words, bounds, 3)
    repeated_runs, _ = repeats(runs, run_text, number)

    inside = ~SEPARATORS[data]
    begins = np.ones(len(data), bool)
    begins[1:] = SEPARATORS[data[:-1]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = np.flatnonzero(begins & inside)
    lengths = np.diff(np.append(np.cumsum(inside)[begins] - 1, inside.sum()))
    long_words = per_text(lengths > 12, bounds)
    short_words = per_text(lengths < 4, bounds)
    spread = np.sqrt(per_text(lengths.astype(float) ** 2, bounds) / some)

    ends = np.flatnonzero((data == 10))
    line_bounds = np.unique(np.concatenate([offsets, ends + 1]))
    lines = run_hashes(BYTE_VALUES[data], line_bounds[:-1], line_bounds[1:])
    line_text = np.searchsorted(offsets, line_bounds[:-1], side="right") - 1
    line_counts = np.maximum(np.bincount(line_text, minlength=number), 1)
    repeated_lines, _ = repeats(lines, line_text, number)
    return np.stack([
        np.log1p(np.diff(offsets)), np.log1p(counts), *shares, per_text(lengths, bounds) / some, spread, long_words / some,
        short_words / some, repeated / some, commonest / some, repeated_runs / some, repeated_lines / line_counts,
        counts / line_counts], axis=1).astype(np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every row of documents (doc_id, text)."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                rows = statistics(part.column("text"))
                starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(starts, pa.array(rows.ravel()))], ["doc_id", "statistics"])

    return docs.mapInArrow(measure, "doc_id long, statistics array<float>")


class Trees(NamedTuple):
    """Full binary trees of equal depth, one a row; a node's children stand at twice its place and one or two more."""

    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the label 1."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for statistic, limit, leaf in zip(self.statistic, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, statistic[node]] > limit[node])
            total += leaf[node - len(statistic)]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost trees for the logistic loss; each split takes the best gain found in the histograms of its node."""
    number, width = rows.shape
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(edges[j], rows[:, j]) for j in range(width)])
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    total = np.full(number, start)
    inner = 2**depth - 1
    found = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for statistic, limit, leaf in zip(found.statistic, found.limit, found.leaf):
        chance = 1 / (1 + np.exp(-total))
        slope, evidence = labels - chance, chance * (1 - chance)
        node = np.zeros(number, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = (node - first) * BINS
            sums = np.stack([[np.bincount(place + binned[j], weights, nodes * BINS).reshape(nodes, BINS) for j in range(width)]
                             for weights in (slope, evidence)]).cumsum(axis=3)
            left, whole = sums[..., :-1], sums[..., -1:]
            right = whole - left
            worth = lambda side: side[0] ** 2 / (side[1] + LEAF_PRIOR)
            gain = worth(left) + worth(right) - worth(whole)
            gain[(left[1] < MIN_EVIDENCE) | (right[1] < MIN_EVIDENCE)] = 0
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-9
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            statistic[first:first + nodes] = chosen
            limit[first:first + nodes] = np.where(split, edges[chosen, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(number), statistic[node]] > limit[node])
        place = node - inner
        leaf[:] = STEP * np.bincount(place, slope, inner + 1) / (np.bincount(place, evidence, inner + 1) + LEAF_PRIOR)
        total += leaf[place]
    return found


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality", max_labels: int = MAX_LABELS) -> DataFrame:
    """(doc_id, score) for every document, learned from the labels (doc_id and ``label``) that ``learn_from`` picks."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stored(document_statistics(docs), "statistics")
    known = labels.filter(learn_from & F.col(label).isin(0, 1)).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    share = int(min(1, max_labels / max(known.count(), 1)) * 1_000_000)
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).join(rows, "doc_id").toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")])
    trees = None
    if len(sample):
        table = np.stack(sample.column("statistics").to_numpy())
        trees = grow_trees(table.astype(np.float64), sample.column("label").to_numpy().astype(float))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            if trees and len(batch):
                scores = trees.score(batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
