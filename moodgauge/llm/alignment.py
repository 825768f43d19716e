"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which tokens of the other.

Tokens and the bytes they cover form an incidence matrix for each tokenizer, kept as compressed sparse
rows. Row products of these matrices link tokens: over bytes, a product A·Bᵀ links tokens that
overlap and counts the bytes they share; over groups, the stretches between byte offsets where tokens
of both end, it links all tokens that lie in the same group.

``align_documents`` also weighs every link by how many documents of the corpus hold its pair of ids
linked. Documents are aligned in blocks. A block stores its documents' links as numbers of its distinct
pairs; only distinct pairs with one count each are shuffled, so a frequent pair costs one row per block.

Defined cases: a NULL or empty text has no tokens, nor has one that a tokenizer does not give back
byte by byte; rows that share an id are documents of their own; extra columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import namedtuple
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.token_ids import PieceEncoder, piece_encoder, read_tokenizer, slices_by_bytes, string_buffers
from moodgauge.sources.scratch import stored

BLOCK_BYTES = 3 << 20
# Pieces each encoder remembers per worker.
MAX_PIECES = 400_000
SPACE = "▁"
UNKNOWN = 0
# Bits for an id in a linked pair; vocabularies have at most a million ids.
ID_BITS = 20

Encoded = namedtuple("Encoded", "ids")


class Rows(NamedTuple):
    """A matrix of zeros and ones as compressed sparse rows: row i has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def single(cls, columns: np.ndarray) -> "Rows":
        """One entry a row."""
        return cls(np.arange(len(columns) + 1), columns)

    @classmethod
    def runs(cls, sizes: np.ndarray) -> "Rows":
        """Neighbouring rows with ``sizes`` entries each, at neighbouring columns."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]))


def row_products(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries (row, column, value) of the product a·b.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names. Here rows are runs, so
    terms that meet in one entry are neighbours and are added up by counting.
    """
    sizes = np.diff(b.starts)[a.columns]
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    term = np.arange(len(row)) + np.repeat(b.starts[a.columns] - np.cumsum(sizes) + sizes, sizes)
    column = b.columns[term]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    place = np.flatnonzero(first)
    return row[place], column[place], np.diff(np.append(place, len(row)))


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of A, token of B, shared bytes) for tokens of the given sizes over the same bytes."""
    return row_products(Rows.runs(a_sizes), Rows.single(np.repeat(np.arange(len(b_sizes)), b_sizes)))


def groups_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B; a group ends at every byte where tokens of both end."""
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    ends_a, ends_b = np.zeros((2, int(a_sizes.sum())), bool)
    ends_a[a_last], ends_b[b_last] = True, True
    closes = ends_a & ends_b
    return tuple(np.cumsum(closes[last]) - closes[last] for last in (a_last, b_last))


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token of A, token of B) for all tokens that share a group."""
    members = Rows.runs(np.bincount(b_groups, minlength=int(a_groups[-1]) + 1 if len(a_groups) else 0))
    a, b, _ = row_products(Rows.single(a_groups), members)
    return a, b


class SentencePieces(PieceEncoder):
    """Remembers the ids of words it has seen; no piece of the vocabulary goes on past a space that follows a word."""

    def __init__(self, model: bytes, max_pieces: int = MAX_PIECES):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        names[UNKNOWN] = ""
        spelled = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                   for i, name in enumerate(names)]
        self.sizes = np.array([len(b) for b in spelled])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the vocabulary has pieces that go on past a space")
        self.max_pieces, self.tokenizer, self.folds = max_pieces, self, False
        self.forget()

    def encode_batch_fast(self, pieces: list[str], add_special_tokens: bool) -> list[Encoded]:
        # The model itself puts a space before every text; it gives an empty text none.
        alone = [self.model.piece_to_id(SPACE)]
        return [Encoded(ids or alone) for ids in self.model.encode([piece[1:] for piece in pieces], num_threads=1)]

    def spells(self, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Whether each text's tokens, joined, are its own bytes."""
        data, offsets = string_buffers(texts)
        sizes = self.sizes[ids]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        same = np.diff(stops[bounds]) == np.diff(offsets)
        # Compare the texts of equal length, one after the other.
        tokens, letters = np.repeat(same, np.diff(bounds)), np.repeat(same, np.diff(offsets))
        sizes = sizes[tokens]
        place = np.repeat(self.firsts[ids[tokens]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        wrong = np.flatnonzero(self.spelled[place] != data[letters])
        same[np.repeat(np.arange(len(same)), np.diff(offsets))[letters][wrong]] = False
        return same

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that begin with a space, and where each text's ids begin and end."""
        data, offsets = string_buffers(texts)
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        rows = self.rows(pieces.dictionary.to_pylist())[np.asarray(pieces.indices)]
        lengths = self.ends[rows + 1] - self.ends[rows]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[rows] - stops[:-1], lengths) + np.arange(stops[-1])]
        return ids, stops[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def sentence_pieces(model: bytes) -> SentencePieces:
    """The worker's encoder for a model, kept between tasks."""
    return SentencePieces(model)


@lru_cache(maxsize=1)
def byte_sizes(tokenizer_json: str) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for: its text has one character for each."""
    vocabulary = piece_encoder(tokenizer_json, MAX_PIECES).tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


class Tokens(NamedTuple):
    """Tokens of many documents, one after the other: their ids, their sizes in bytes, and each document's first and end."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array, tokenizer_json: str, model: bytes) -> tuple[Tokens, Tokens]:
    """The tokens of a space and each text by both tokenizers; none where either does not give the bytes back."""
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
    sizes = np.diff(string_buffers(spaced)[1])
    a_ids, a_bounds = piece_encoder(tokenizer_json, MAX_PIECES).encode(spaced)
    a_ids, a_bounds = np.delete(a_ids, a_bounds[1:] - 1), a_bounds - np.arange(len(a_bounds))
    encoder = sentence_pieces(model)
    b_ids, b_bounds = encoder.encode(spaced)
    sides = (a_ids, byte_sizes(tokenizer_json)[a_ids], a_bounds), (b_ids, encoder.sizes[b_ids], b_bounds)
    # A byte-level vocabulary can only lose bytes, not change them.
    whole = encoder.spells(b_ids, b_bounds, spaced) & (np.diff(np.concatenate([[0], np.cumsum(sides[0][1])])[a_bounds]) == sizes)
    kept = []
    for ids, token_sizes, bounds in sides:
        counts = np.diff(bounds)
        wanted = np.repeat(whole, counts)
        kept.append(Tokens(ids[wanted], token_sizes[wanted], np.concatenate([[0], np.cumsum(counts * whole)])))
    return kept[0], kept[1]


_NUMBERS = np.arange(100_000)
# Every number's decimal digits, right-aligned, a place for the mark after it, and which of these places it uses.
_DIGITS = np.stack([48 + _NUMBERS // 10**k % 10 for k in (4, 3, 2, 1, 0)] + [0 * _NUMBERS], axis=1).astype(np.uint8)
_USED = np.stack([_NUMBERS >= 10**k for k in (4, 3, 2, 1)] + [_NUMBERS >= 0] * 2, axis=1)
_WIDTH = _USED.sum(axis=1)


def written_groups(a: Tokens, b: Tokens, a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` for all documents together, each with a mark at its end, and where each begins and ends."""
    # A group's tokens of A come before its tokens of B.
    number = int(a_groups[-1]) + 1 if len(a_groups) else 0
    a_stops, b_stops = (np.concatenate([[0], np.cumsum(np.bincount(groups, minlength=number))]) for groups in (a_groups, b_groups))
    a_place = np.arange(len(a.ids)) + b_stops[a_groups]
    b_place = np.arange(len(b.ids)) + a_stops[b_groups + 1]
    ids, marks = np.empty(len(a.ids) + len(b.ids), np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
    for tokens, groups, place, mark in ((a, a_groups, a_place, "|"), (b, b_groups, b_place, ";")):
        ids[place] = tokens.ids
        marks[place[np.diff(groups, append=-1) != 0]] = ord(mark)
    text = _DIGITS[ids]
    text[:, 5] = marks
    ends = np.concatenate([[0], np.cumsum(_WIDTH[ids])])
    return text[_USED[ids]], ends[a.bounds + b.bounds]


def align_block(docs: pa.RecordBatch, tokenizer_json: str, model: bytes) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """A block's distinct linked pairs of ids, how many of its documents hold each, and its documents with their links."""
    a, b = tokenize(docs.column("text"), tokenizer_json, model)
    a_groups, b_groups = groups_of(a.sizes, b.sizes)
    groups = np.append(a_groups, a_groups[-1:] + 1 if len(a_groups) else 0)[a.bounds]
    text, places = written_groups(a, b, a_groups, b_groups)
    text = text.tobytes()
    digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(places.tolist(), places[1:].tolist())]

    a_token, b_token = group_links(a_groups, b_groups)
    number = len(docs)
    document = np.repeat(np.arange(number), np.diff(a.bounds))[a_token]
    # Sorting one number for document and pair is faster than finding each pair's place first.
    held, times = np.unique((document << 2 * ID_BITS) | (a.ids[a_token].astype(np.int64) << ID_BITS) | b.ids[b_token], return_counts=True)
    owner, held = held >> 2 * ID_BITS, held & ((1 << 2 * ID_BITS) - 1)
    pairs = np.unique(held)
    held = np.searchsorted(pairs, held)
    return pairs, np.bincount(held, minlength=len(pairs)), pa.table({
        "doc_id": docs.column("doc_id"), "n_a": np.diff(a.bounds), "n_b": np.diff(b.bounds), "n_groups": np.diff(groups),
        "n_links": np.bincount(document, minlength=number).astype(np.int64), "groups_sha256": digests,
        **{name: pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(number + 1)), pa.array(values.astype(np.int32)))
           for name, values in (("pair", held), ("times", times))}})


def aligned_blocks(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """(block, pairs, documents, content): documents aligned together, their own rows as compressed Arrow data."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BLOCK_BYTES):
                pairs, documents, table = align_block(part, tokenizer_json, model)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(table)
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), one(pairs), one(documents), pa.array([sink.getvalue().to_pybytes()])],
                    ["block", "pairs", "documents", "content"])
                number += 1

    return docs.mapInArrow(align, "block long, pairs array<long>, documents array<long>, content binary")


def weigh_links(block: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's documents with their links weighed by the corpus' counts of their pairs."""
    counts = counts.sort_by("pair")
    weight, best = (counts.column(name).to_numpy() for name in ("count", "best"))
    with pa.ipc.open_stream(block.column("content")[0].as_buffer()) as reader:
        docs = reader.read_all().combine_chunks()
    lists = [docs.column(name).combine_chunks() for name in ("pair", "times")]
    pair, times = (x.flatten().to_numpy() for x in lists)
    owner = np.repeat(np.arange(len(docs)), np.diff(lists[0].offsets.to_numpy()))
    add = lambda values: pa.array(np.bincount(owner, values, len(docs)).astype(np.int64))
    return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
        "n_best", add(times * best[pair])).append_column("count_sum", add(times * weight[pair]))


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Align every document's tokens by a byte-level ``tokenizers`` file with those by a ``sentencepiece`` model.

    Per document: its tokens by each, its groups and links, a digest of the groups, the links whose pair
    occurs in more documents than any other pair of the same first id (``n_best``, ties included), and the
    sum of the pairs' document counts over all links.
    """
    with open(piece_model, "rb") as file:
        model = file.read()
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = stored(aligned_blocks(docs, read_tokenizer(byte_tokenizer), model), "aligned")
    asked = blocks.select("block", F.inline(F.arrays_zip("pairs", "documents"))).withColumnRenamed("pairs", "pair")
    # An id is linked to no more ids than the other vocabulary has, which bounds the window.
    same_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = stored(asked.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(same_first)), "pair-counts")
    answers = asked.select(F.col("block").alias("asked_by"), "pair").join(counts, "pair")
    return (blocks.select("block", "content").groupBy("block").cogroup(answers.groupBy("asked_by"))
            .applyInArrow(weigh_links, ALIGNED))
