"""Fast exact tokenisation of whole texts with a ``tokenizers`` file.

Both supported kinds of vocabulary split a text before merging bytes, and always split where
white space begins or where an ASCII letter meets ASCII punctuation. A text is therefore cut at
those places, each distinct piece is encoded once, and the ids are put together with numpy. The
result equals encoding the whole text, at a fraction of the time, since most pieces repeat.
"""

from __future__ import annotations

import json
import os
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 1
# Pieces remembered per Python worker, about 150 MB; a full memory is emptied, which costs time only.
MAX_PIECES = 700_000
MAX_BATCH_BYTES = 16 << 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_PRINTABLE = (_BYTES > 32) & (_BYTES < 127)
_PUNCTUATION = _PRINTABLE & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
_GAP = (_BYTES == 32) | (_BYTES == 10)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where(_BYTES == 10, 32, _BYTES)).astype(np.uint8)
# First bytes of two- and three-byte characters among which there is no white space.
_LEAD_2 = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)
_LEAD_3 = (_BYTES == 0xE0) | ((_BYTES >= 0xE4) & (_BYTES <= 0xEF))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text begins and ends in them; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int = MAX_BATCH_BYTES):
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    total, first = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(first, i - first)
            total, first = 0, i
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the bytes can be cut without changing any token."""
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        solid = _PRINTABLE[before]
        solid[1:] |= _LEAD_2[data[:-2]] & (before[1:] >= 0x80)
        solid[2:] |= _LEAD_3[data[:-3]] & (before[2:] >= 0x80) & (before[1:-1] >= 0x80)
        cut[1:] = (_GAP[here] & solid) | (_LETTER[before] & _PUNCTUATION[here])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Remembers the ids of pieces it has seen."""

    def __init__(self, tokenizer_json: str, max_pieces: int = MAX_PIECES):
        # A task has one core; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.max_pieces = max_pieces
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        normalizer = json.loads(tokenizer_json).get("normalizer") or {}
        steps = {(n["type"], n.get("content")) for n in normalizer.get("normalizers", [normalizer]) if n}
        # What the vocabulary folds anyway is folded first, so that more pieces are equal.
        self.folds = {("Lowercase", None), ("Replace", " ")} <= steps
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def rows(self, pieces: list[str]) -> np.ndarray:
        """The memory row of each piece, encoding those not seen before."""
        rows = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(rows < 0)
        if not len(missing):
            return rows
        if self.known and len(self.known) + len(missing) > self.max_pieces:
            self.forget()
            return self.rows(pieces)
        new = [pieces[i] for i in missing]
        first = len(self.known)
        for at in range(0, len(new), 20_000):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new[at:at + 20_000], add_special_tokens=False)]
            ends = self.ends[-1] + np.cumsum([len(x) for x in encoded], dtype=np.int64)
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.ends[-1]], np.empty(2 * int(ends[-1]), np.uint32)])
            self.ids[self.ends[-1]:ends[-1]] = np.fromiter((i for x in encoded for i in x), np.uint32, int(ends[-1] - self.ends[-1]))
            self.ends = np.concatenate([self.ends, ends])
        self.known.update(zip(new, range(first, first + len(new))))
        rows[missing] = np.arange(first, first + len(new))
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by ``END_ID``, and where each text's ids begin and end."""
        data, offsets = string_buffers(texts)
        if self.folds:
            data = _FOLDED[data]
        starts = piece_starts(data, offsets)
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        rows = self.rows(pieces.dictionary.to_pylist())[np.asarray(pieces.indices)]
        lengths = self.ends[rows + 1] - self.ends[rows]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.ends[rows] - stops[:-1], lengths) + np.arange(stops[-1])
        text_ends = stops[np.searchsorted(starts, offsets[1:])]
        ids = np.insert(self.ids[source], text_ends, END_ID)
        return ids, np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(tokenizer_json: str, max_pieces: int = MAX_PIECES) -> PieceEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json, max_pieces)
    return _encoders[key]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
