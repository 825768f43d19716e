"""Documents into fixed windows of tokens by best-fit decreasing.

Overlong documents are first cut into full windows. What is left is sorted by length, longest
first, and each piece goes into the open window that it fills most tightly, found in a segment
tree indexed by remaining capacity. Every task packs its own documents, some million tokens at a
time: nothing is shuffled, memory is bounded, and the padding is that of a task's last windows.

Defined cases: NULL or empty text is its end id alone; documents that share an id are packed one
by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.token_ids import piece_encoder, read_tokenizer, slices_by_bytes

WINDOW = 2048
# Tokens that wait to be packed together: 8 MB, a thousand windows.
TOKENS_AT_ONCE = 2 << 20
BATCH_BYTES = 1 << 20
PIECES_PER_BATCH = 250
# The encoder's memory, kept small since waiting tokens need room beside it.
REMEMBERED_PIECES = 500_000
SEQUENCES_PER_TASK = 1 << 32
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of their numbers."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the least capacity of at least ``length``."""
        node = length + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of each piece, and the number of windows."""
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_windows, count = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take_tightest(length)
        if found is None:
            found, count = (window, count), count + 1
        capacity, number = found
        numbers[i], offsets[i] = number, window - capacity
        if capacity > length:
            open_windows.add(capacity - length, number)
    return numbers, offsets, count


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece: its document, place in the document, sequence, offset there and ids.

    ``token_ids`` are little-endian unsigned 32-bit integers; a document ends with the end id.
    """
    tokenizer = read_tokenizer(tokenizer_file)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, REMEMBERED_PIECES)
        next_sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        waiting: list[tuple] = []
        tokens = 0

        def packed() -> Iterable[pa.RecordBatch]:
            nonlocal next_sequence
            ids, keys, valid, *columns = (np.concatenate(c) for c in zip(*waiting))
            numbers, offsets, count = best_fit_decreasing(columns[1], window)
            # The pieces follow each other in the ids, so their bytes need no copy.
            ends = np.concatenate([[0], np.cumsum(4 * columns[1])])
            for first in range(0, len(keys), PIECES_PER_BATCH):
                part = slice(first, first + PIECES_PER_BATCH)
                edges = ends[first:first + PIECES_PER_BATCH + 1]
                raw = [None, pa.py_buffer((edges - edges[0]).astype(np.int32)), pa.py_buffer(ids[edges[0] // 4:edges[-1] // 4])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part], mask=~valid[part]), *(pa.array(c[part]) for c in columns),
                     pa.array(next_sequence + numbers[part]), pa.array(offsets[part]),
                     pa.Array.from_buffers(pa.binary(), len(edges) - 1, raw)],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
            next_sequence += count
            waiting.clear()
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[row] - start, window)
                keys = part.column("doc_id").cast(pa.int64())
                waiting.append((ids.astype("<u4"), np.asarray(keys.fill_null(0))[row], np.asarray(keys.is_valid())[row], start, length, sizes[row]))
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield from packed()
                    tokens = 0
        if waiting:
            yield from packed()

    # Sorting inside each task makes a repeated task pack its documents in the same way.
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, PIECE_SCHEMA)
