"""A bigram language model by deleted interpolation, trained on a corpus and applied to all of it.

The probability of a token mixes three estimates: how often it followed the token before it, how
often it occurs at all, and an equal share for every known word and one unknown. The mixture's
weights depend on how often the context occurs, and are learned by expectation-maximisation on
held-out counts: each training document is scored with its own counts deleted from the corpus'.

The corpus is cut into blocks of whole documents. A block asks for the corpus' counts of its
distinct words and pairs once each, however often they occur in it; the counts are added up by ranges
of hashes and sent back. No table of counts is ever held in one place, and a frequent pair sends
one number per block.

Defined cases: NULL or empty text is its end alone; a NULL id reads as empty text when documents are
dealt to training and held-out ones; rows that share an id are scored one by one; without any
training document every token is unknown; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.hashing import mix, word_hashes
from moodgauge.llm.token_ids import slices_by_bytes, string_buffers
from moodgauge.sources.scratch import stored

END = np.uint64(0x2545F4914F6CDD1D)
FOLDS, HELD_OUT = 7, 2
BLOCK_BYTES = 6 << 20
# Hashing takes about 50 bytes of memory for each byte of text.
HASHING_BYTES = 256 << 10
RANGE_BYTES = 4 << 20
# Estimates enter the learning of weights as ratios, to a quarter of a power of two.
STEPS = 4
CONTEXT_CLASSES = 64
ROUNDS = 60


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT


def packed(numbers: np.ndarray) -> bytes:
    """64-bit integers with all their first bytes first, then all second ones: those of small numbers are 0 and compress away."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def to_blocks(docs: DataFrame) -> DataFrame:
    """(block, bytes, content): documents together, as compressed Arrow data."""
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                size = len(string_buffers(part.column("text"))[0])
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()])],
                                                 ["block", "bytes", "content"])
                number += 1

    return docs.mapInArrow(gather, "block long, bytes long, content binary")


class Block:
    """A block's tokens as numbers of its distinct words, and its distinct pairs of neighbours."""

    def __init__(self, content: bytes):
        table = pa.ipc.open_stream(content).read_all().combine_chunks().to_batches()[0]
        self.doc_ids = table.column("doc_id")
        tokens, sizes = [], []
        for part in slices_by_bytes(table, "text", HASHING_BYTES):
            words, bounds = word_hashes(*string_buffers(part.column("text")), fold_case=True)
            tokens.append(np.insert(words, bounds[1:], END))
            sizes.append(np.diff(bounds) + 1)
        self.sizes = np.concatenate(sizes)
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.words, word = np.unique(np.concatenate(tokens), return_inverse=True)
        self.word = word.astype(np.int32)
        # A text begins after the end of another, so the end is the context of its first token.
        self.before = np.roll(self.word, 1)
        self.before[np.cumsum(self.sizes) - self.sizes] = np.searchsorted(self.words, END)
        self.pairs, pair = np.unique(mix(self.words * np.uint64(3))[self.before] + self.words[self.word], return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.training = np.array([not is_held_out(d) for d in self.doc_ids.to_pylist()], bool)


def ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """(kind, range, block, keys, counts): each block's distinct words and pairs with its own training counts."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def request(number: int, content: pa.Buffer) -> pa.RecordBatch:
        block = Block(content)
        weights = block.training[block.document].astype(np.float64)
        rows = []
        for kind, keys, item in ((1, block.words, block.word), (2, block.pairs, block.pair)):
            counts = np.bincount(item, weights, len(keys)).astype(np.int64)
            bounds = np.append(np.searchsorted(keys, edges), len(keys)).tolist()
            rows += [(kind, i, number, packed_keys(keys[a:b]), packed(counts[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
            ["kind", "range", "block", "keys", "counts"])

    def requests(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("block").to_pylist(), batch.column("content")):
                # Nothing of a block is held while the next one is read.
                yield request(number, content.as_buffer())

    return blocks.mapInArrow(requests, "kind int, range int, block long, keys binary, counts binary")


def add_up(requests: DataFrame) -> DataFrame:
    """(block, kind, range, totals, tokens, known): the corpus' counts of what each block asked for.

    ``tokens`` and ``known`` are the range's training tokens and distinct known words, on one row of each range.
    """
    def total(group: pa.Table) -> pa.Table:
        keys = [unpacked_keys(k) for k in group.column("keys").to_pylist()]
        counts = np.concatenate([unpacked(c) for c in group.column("counts").to_pylist()])
        distinct, item = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(item, counts, len(distinct)).astype(np.int64)
        answers = np.split(totals[item], np.cumsum([len(k) for k in keys])[:-1])
        words = group.column("kind")[0].as_py() == 1
        one = np.zeros(len(keys), np.int64)
        one[0] = words
        return pa.table({"block": group.column("block"), "kind": group.column("kind"), "range": group.column("range"),
                         "totals": pa.array([packed(a) for a in answers], pa.binary()),
                         "tokens": one * totals.sum(), "known": one * np.count_nonzero(totals)})

    return requests.groupBy("kind", "range").applyInArrow(
        total, "block long, kind int, range int, totals binary, tokens long, known long")


def answered(blocks: DataFrame, answers: DataFrame, use: Callable[[Block, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``use`` to every block with the corpus' counts of its words and of its pairs."""
    def apply(own: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.sort_by([("kind", "ascending"), ("range", "ascending")])
        kinds, totals = asked.column("kind").to_pylist(), asked.column("totals").to_pylist()
        words, pairs = (np.concatenate([unpacked(t) for k, t in zip(kinds, totals) if k == kind]).view(np.int64) for kind in (1, 2))
        return use(Block(own.column("content")[0].as_buffer()), words, pairs)

    return (blocks.select("block", "content").groupBy("block")
            .cogroup(answers.select("block", "kind", "range", "totals").groupBy("block")).applyInArrow(apply, schema))


def context_class(counts: np.ndarray) -> np.ndarray:
    """The power of two a context's count lies in, from 1; 0 for a context that was never seen."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1))) + 1, 0).astype(np.int64)


def held_out_ratios(tokens: int, known: int) -> Callable[[Block, np.ndarray, np.ndarray], pa.Table]:
    """Count training tokens by context class and by what the estimates say once their document is deleted."""
    def count(block: Block, words: np.ndarray, pairs: np.ndarray) -> pa.Table:
        chosen = block.training[block.document]
        document, word, before, pair = (x[chosen] for x in (block.document, block.word, block.before, block.pair))

        def without_own(totals: np.ndarray, item: np.ndarray, counted: np.ndarray, size: int) -> np.ndarray:
            """Corpus counts of ``item`` less those of ``counted`` in the same document."""
            own, number = np.unique(document * size + counted, return_counts=True)
            wanted = document * size + item
            at = np.minimum(np.searchsorted(own, wanted), max(len(own) - 1, 0))
            return totals[item] - np.where(own[at] == wanted, number[at], 0)

        follows = without_own(pairs, pair, pair, len(pairs)).astype(float)
        context = without_own(words, before, word, len(words)).astype(float)
        occurs = without_own(words, word, word, len(words)).astype(float)
        rest = np.maximum(tokens - block.sizes[document], 1)

        def level(ratio: np.ndarray) -> np.ndarray:
            return np.where(ratio > 0, np.round(STEPS * np.log2(np.maximum(ratio, 1e-30))) + 1000, 0).astype(np.int64)

        cell = (context_class(context) * 4096 + level(follows / np.maximum(context, 1) * (known + 1))) * 4096 + level(occurs / rest * (known + 1))
        cells, number = np.unique(cell, return_counts=True)
        return pa.table({"cell": cells, "n": number})

    return count


def learn_weights(cells: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Weights of the pair, word and equal-share estimates per context class, by expectation-maximisation."""
    def ratio(level: np.ndarray) -> np.ndarray:
        return np.where(level > 0, 2.0 ** ((level - 1000) / STEPS), 0.0)

    classes = cells >> 24
    estimates = np.stack([ratio((cells >> 12) & 4095), ratio(cells & 4095), np.ones(len(cells))], axis=1)
    weights = np.full((CONTEXT_CLASSES, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2
    for _ in range(ROUNDS):
        shares = weights[classes] * estimates
        shares *= (numbers / shares.sum(axis=1))[:, None]
        gained = np.stack([np.bincount(classes, shares[:, k], CONTEXT_CLASSES) for k in range(3)], axis=1) + 1
        gained[0, 0] = 0  # a context that was never seen has no followers
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def score_texts(tokens: int, known: int, weights: np.ndarray) -> Callable[[Block, np.ndarray, np.ndarray], pa.Table]:
    def score(block: Block, words: np.ndarray, pairs: np.ndarray) -> pa.Table:
        count, context = words[block.word], words[block.before]
        share = weights[context_class(context)]
        probability = (share[:, 0] * pairs[block.pair] / np.maximum(context, 1) + share[:, 1] * count / max(tokens, 1) + share[:, 2] / (known + 1))
        number = len(block.sizes)
        base = np.log10((count + 1) / (tokens + known + 1))
        return pa.table({
            "doc_id": block.doc_ids, "held_out": ~block.training, "n_tokens": block.sizes.astype(np.int64),
            "n_known": np.bincount(block.document, count > 0, number).astype(np.int64),
            "train_tokens": np.full(number, tokens, np.int64),
            "base_score": np.bincount(block.document, base, number), "score": np.bincount(block.document, np.log10(probability), number)})

    return score


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every document: log10 probability of its text by the model and by single words with add-one counts."""
    blocks = stored(to_blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))), "blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    answers = stored(add_up(ask(blocks, 1 + size // RANGE_BYTES)), "counts")
    corpus = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("known"), F.lit(0)).alias("known")).first()
    # The cells form a fixed grid: their number does not follow the corpus.
    cells = (answered(blocks, answers, held_out_ratios(corpus.tokens, corpus.known), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float))
    return answered(blocks, answers, score_texts(corpus.tokens, corpus.known, weights), SCORES)
