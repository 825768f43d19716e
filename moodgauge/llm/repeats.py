"""Removing text that repeats: every byte inside a 100-byte string that also starts earlier in the corpus.

This is what a suffix array of the whole corpus would show, found without sorting every suffix:

1. Each 100-byte window is assigned to one of its 32-byte grams, the one with the least hash. Equal
   windows choose the same gram at the same place, so it is enough to compare windows of one gram.
   Neighbouring windows with the same gram form a segment: about one per 35 bytes.
2. Segments are put into buckets by their gram. Those whose 64-bit hashes of all their grams agree are
   taken as equal, and all but the earliest are repeats; no refinement is needed for them.
3. Where one gram occurs in different segments, at the edges of repeats, the earliest of each is
   compared window by window. There the suffixes are bucketed by their first 8 bytes, and buckets are
   refined by the bucket numbers of later offsets: 8 bytes on, then 16, 32 and so on, each step
   reusing the numbers of the one before, until they stand for 100 bytes.

A gram in very many different segments, such as those at the edges of a passage that every document has
next to other text, is never compared in one place: the earliest start of each of its windows is a minimum
that Spark takes in parts.

Equal segments of one batch are reduced to the earliest before anything is shuffled, so a passage in
a third of all documents sends one row per batch.

Defined cases: the order is that of document ids, NULL first, then of places in a text; NULL text is
empty; rows that share an id are told apart by their text, and rows equal in both count once and
get the same result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.hashing import BYTE_VALUES, mix, run_hashes
from moodgauge.llm.token_ids import slices_by_bytes, string_buffers
from moodgauge.sources.scratch import small_side, stored

LENGTH = 100
GRAM = 32
GRAMS = LENGTH - GRAM + 1
BATCH_BYTES = 2 << 20
REFINE_BYTES = 2 << 20
# Grams of more different segments than this are compared by hashes of their windows, spread over all tasks.
CROWD = 4096
# A broadcast window or segment is a few dozen bytes.
MAX_BROADCAST_ROWS = 500_000
FIRST_ID = -(1 << 63)
# A segment's place in one integer that sorts by text tag, then by place: 16 bits of tag, 32 of the
# first window's start, 7 of the number of windows.
TAG, COUNT = 39, 7


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on, by doubling."""
    hashes, width = BYTE_VALUES[data], 1
    while width < GRAM:
        hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]) if len(hashes) > width else hashes[:0]
        width *= 2
    return hashes


def least_gram(hashes: np.ndarray) -> np.ndarray:
    """For each window, the place of its gram with the least hash, the first of equal ones."""
    # No text has 2^31 bytes or more.
    place_bits = np.uint64(31)
    keys = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= GRAMS:
        keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
    rest = GRAMS - width
    keys = np.minimum(keys[:-rest], keys[rest:]) if rest else keys
    return (keys & np.uint64((1 << 31) - 1)).astype(np.int64)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every segment's text, first window, number of windows, gram and content hash."""
    empty = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    grams = gram_hashes(data)
    chosen = least_gram(grams)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    valid = np.arange(len(chosen)) + LENGTH <= offsets[1:][text]
    new = valid.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else empty
    content = run_hashes(grams, first, first + count + GRAMS - 1)
    content = mix(content + (chosen[first] - first).astype(np.uint64) * np.uint64(GRAMS + 1) + count.astype(np.uint64))
    return text[first], first - offsets[:-1][text[first]], count, grams[chosen[first]], content


def merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of one text that touch or overlap; spans are sorted by text and start."""
    if not len(text):
        return text, start, end
    far = int(end.max()) + 2
    reach = np.maximum.accumulate(end + text * far)
    new = np.ones(len(text), bool)
    new[1:] = start[1:] + text[1:] * far > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1
    return text[first], start[first], reach[last] - text[first] * far


def compare_segments(docs: DataFrame) -> DataFrame:
    """(gram, content, id, spot, span_end) of segments for comparison, and known repeats with a ``span_end``."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                ids = np.asarray(part.column("id"))
                tags = np.asarray(part.column("tag")).astype(np.int64)
                text, first, count, gram, content = segments(*string_buffers(part.column("text")))
                spot = (tags[text] << TAG) | (first << COUNT) | count
                order = np.lexsort((spot, ids[text], content, gram))
                same = np.zeros(len(order), bool)
                a, b = order[1:], order[:-1]
                same[1:] = (gram[a] == gram[b]) & (content[a] == content[b]) & ((ids[text[a]] != ids[text[b]]) | (spot[a] != spot[b]))
                known = np.zeros(len(order), bool)
                known[order] = same
                asked = ~known
                t, s, e = merged(text[known], first[known], first[known] + count[known] + LENGTH - 1)
                spans = (tags[t] << TAG) | (s << COUNT)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([gram[asked], mix(spans.astype(np.uint64) + ids[t].astype(np.uint64))]).view(np.int64)),
                    pa.array(np.concatenate([content[asked].view(np.int64), np.zeros(len(t), np.int64)])),
                    pa.array(np.concatenate([ids[text[asked]], ids[t]])), pa.array(np.concatenate([spot[asked], spans])),
                    pa.array(np.concatenate([np.zeros(asked.sum(), np.int32), e.astype(np.int32)]))],
                    ["gram", "content", "id", "spot", "span_end"])

    return docs.mapInArrow(find, "gram long, content long, id long, spot long, span_end int")


def same_windows(strings: list[bytes]) -> np.ndarray:
    """A number for every 100-byte window of the strings, equal for equal windows.

    Buckets start as 8-byte grams. A bucket is refined by the numbers that hold at later offsets;
    a suffix that is alone in its bucket keeps its number and needs no further sorting.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:i + len(data)]
    buckets = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    depth = 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        shared = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
        later = np.zeros(len(data), np.int64)
        later[:len(data) - step] = buckets[step:] + 1
        pairs = (buckets[shared] << 32) | later[shared]
        refined = buckets.copy()
        refined[shared] = np.unique(pairs, return_inverse=True)[1] + len(data)
        buckets = np.unique(refined, return_inverse=True)[1].astype(np.int64)
        depth += step
    return buckets


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(id, tag, start, end) of windows that equal an earlier one, among segments that share a gram."""
    def refine(group: list[tuple]) -> pa.RecordBatch:
        lengths = np.array([len(r[3]) for r in group])
        numbers = same_windows([r[3] for r in group])
        row = np.repeat(np.arange(len(group)), lengths - LENGTH + 1)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(lengths - LENGTH + 1) - lengths + LENGTH - 1, lengths - LENGTH + 1)
        windows = numbers[(np.cumsum(lengths) - lengths)[row] + inner]
        repeat = np.ones(len(row), bool)
        repeat[np.unique(windows, return_index=True)[1]] = False
        spot = np.array([r[2] for r in group], np.int64)
        start = ((spot >> COUNT) & 0xFFFFFFFF)[row] + inner
        t, s, e = merged(row[repeat], start[repeat], start[repeat] + LENGTH)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[1] for r in group], np.int64)[t]), pa.array((spot[t] >> TAG).astype(np.int32)),
             pa.array(s.astype(np.int32)), pa.array(e.astype(np.int32))], ["id", "tag", "start", "end"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "id", "spot", "string"))):
                # A comparison takes whole buckets, as many as make up a few million bytes.
                if size > REFINE_BYTES and row[0] != group[-1][0]:
                    yield refine(group)
                    group, size = [], 0
                if not group or row[:3] != group[-1][:3]:
                    group.append(row)
                    size += len(row[3])
        if group:
            yield refine(group)

    ordered = rows.repartition("gram").sortWithinPartitions("gram", "id", "spot")
    return ordered.mapInArrow(compare, "id long, tag int, start int, end int")


def crowded_windows(rows: DataFrame) -> DataFrame:
    """What ``repeated_windows`` gives, for grams of any number of segments."""
    hashes = F.transform(F.sequence(F.lit(1), F.octet_length("string") - (LENGTH - 1)),
                         lambda i: F.xxhash64(F.substring("string", i, F.lit(LENGTH))))
    # The place holds the text's tag and the window's start.
    windows = stored(rows, "crowded").select("gram", "id", "spot", F.posexplode(hashes).alias("at", "window")).select(
        "gram", "window", F.struct("id", (F.shiftright("spot", COUNT) + F.col("at")).alias("place")).alias("found"))
    shared = stored(windows.groupBy("gram", "window").agg(F.min("found").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "shared-windows")
    start = F.col("found.place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return windows.join(small_side(shared, MAX_BROADCAST_ROWS), ["gram", "window"]).filter("found <> first").select(
        "found.id", F.shiftright("found.place", TAG - COUNT).cast("int").alias("tag"), start.alias("start"), (start + LENGTH).alias("end"))


def segment_strings(docs: DataFrame, wanted: DataFrame, few: bool = False) -> DataFrame:
    """(gram, id, spot, string): the bytes under each wanted segment.

    If there are ``few``, they are broadcast, and the texts stay where they are.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                rows = []
                for doc, text, wishes in zip(*(part.column(c).to_pylist() for c in ("id", "text", "wanted"))):
                    data = text.encode()
                    for wish in wishes:
                        first = (wish["spot"] >> COUNT) & 0xFFFFFFFF
                        rows.append((wish["gram"], doc, wish["spot"], data[first:first + (wish["spot"] & 127) + LENGTH - 1]))
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["gram", "id", "spot", "string"])

    lists = wanted.groupBy("id", (F.col("spot").bitwiseAND(F.lit(-1 << TAG)) / (1 << TAG)).cast("int").alias("tag")).agg(
        F.collect_list(F.struct("gram", "spot")).alias("wanted"))
    return docs.join(F.broadcast(lists) if few else lists, ["id", "tag"]).mapInArrow(cut, "gram long, id long, spot long, string binary")


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Widen a span of UTF-8 bytes so that it cuts no character in two."""
    while start and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", cut_characters: bool = True) -> DataFrame:
    """(doc_id, text, spans, kept) per row: the removed byte spans, in order, and the bytes that are left.

    A repeat can begin or end inside a character. With ``cut_characters`` off such characters go as a
    whole, so that what is left is valid text.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST_ID)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("tag", F.xxhash64("text").bitwiseAND(F.lit(0xFFFF)).cast("int"))
    bucket = Window.partitionBy("gram")
    compared = (compare_segments(docs)
                .withColumn("last", F.lag(F.struct("content", "id", "spot")).over(bucket.orderBy("content", "id", "spot")))
                # A row that repeats another row has the same id and spot, and is no repeat of itself.
                .withColumn("repeated", F.coalesce((F.col("last.content") == F.col("content")) & (
                    (F.col("last.id") != F.col("id")) | (F.col("last.spot") != F.col("spot"))), F.lit(False)))
                .withColumns({"varied": F.min("content").over(bucket) != F.max("content").over(bucket),
                              "crowded": F.count_if((F.col("span_end") == 0) & ~F.col("repeated")).over(bucket) > CROWD}))
    # Segments that occur once, most of a corpus, end here.
    found = stored(compared.filter("span_end > 0 or repeated or varied")
                   .select("gram", "id", "spot", "span_end", "crowded", (F.col("repeated") & (F.col("span_end") == 0)).alias("repeated")), "repeats")

    different = found.filter("span_end = 0 and not repeated")
    late = repeated_windows(segment_strings(docs, different.filter("not crowded")))
    crowded = different.filter("crowded")
    number = crowded.limit(MAX_BROADCAST_ROWS + 1).count()
    if number:
        # The other segments' texts travel once, as those of the result do; these would take them round again.
        late = late.union(crowded_windows(segment_strings(docs, crowded, few=number <= MAX_BROADCAST_ROWS)))
    start = F.expr(f"cast(shiftright(spot, {COUNT}) & 4294967295L as int)")
    end = F.when(F.col("span_end") > 0, F.col("span_end")).otherwise(
        start + F.expr("cast(spot & 127 as int)") + F.lit(LENGTH - 1))
    whole = found.filter("span_end > 0 or repeated").select(
        "id", F.shiftright("spot", TAG).cast("int").alias("tag"), start.alias("start"), end.alias("end"))
    spans = whole.union(late).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                all_spans, kept = [], []
                for content, found_spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, runs = content.encode(), []
                    for a, b in sorted((x["start"], x["end"]) for x in found_spans or ()):
                        if not cut_characters:
                            a, b = whole_characters(data, a, b)
                        if runs and a <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], b)
                        else:
                            runs.append([a, b])
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    all_spans.append([{"start": a, "end": b} for a, b in runs])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text"), pa.array(all_spans, kinds), pa.array(kept, pa.binary())], ["id", "text", "spans", "kept"])

    result = docs.join(spans, ["id", "tag"], "left").select("id", "text", "spans").mapInArrow(
        cut, "id long, text string, spans array<struct<start:int,end:int>>, kept binary")
    return result.select(F.when(F.col("id") != FIRST_ID, F.col("id")).alias("doc_id"), "text", "spans", "kept")
