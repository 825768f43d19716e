"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them.

All texts, pages and ids here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodgauge.llm import near_duplicates, packing, quality, repeats, sharding, token_store, warc
from moodgauge.llm.components import connected_components
from moodgauge.llm.decontamination import find_leaks
from moodgauge.llm.language_model import is_held_out, score_documents
from moodgauge.llm.near_duplicates import near_duplicate_classes
from moodgauge.llm.page_text import extract_page_text, main_text
from moodgauge.llm.repeats import remove_repeats
from moodgauge.llm.token_ids import PieceEncoder

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, id string, kept string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sample_texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefghijklmnoprstuvé") for _ in range(draw.randint(1, 9))) for _ in range(900)]
    say = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base, passage = say(300), say(40)
    edited = base.split()
    edited[100] = "other"
    return [None, "", " \n\t ", "one", "one two three", base, base, " ".join(edited), base.upper(), passage + "\n" + say(90),
            say(70) + " " + passage, say(30) + "\n" + passage + "\n" + say(30), "same line here\n" * 30, say(9000), "x" * 5000,
            "don't  stop\n\n now then wide\x1cgap <|endoftext|> $5 #1 !!", "日本語 の 文 を 書く。\t" * 9, say(25), "ßΣΑΣ é É"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", "host" + str(i % 3) if i % 5 else None, None, "clash", "clash", "clash") for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(sample_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_encoding_equals_encoding_the_whole_text(name, texts):
    whole = Tokenizer.from_file(tokenizer(name))
    whole.encode_special_tokens = True
    with open(tokenizer(name), encoding="utf-8") as file:
        ids, bounds = PieceEncoder(file.read()).encode(pa.array(list(texts.values())))
    for text, a, b in zip(texts.values(), bounds, bounds[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids + [1]


def test_token_store_round_trip(spark, docs, empty, texts, scratch_dir):
    token_store.write_tokens(docs, scratch_dir + "/store", tokenizer("word_bpe_49k.json"))
    store = token_store.read_tokens(spark, scratch_dir + "/store")
    tokens = {r.doc_id: r.tokens for r in store.collect()}
    start = 0
    for row in token_store.token_index(store).orderBy("doc_id").collect():
        raw = np.array(tokens[row.doc_id], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(tokens[row.doc_id]), zlib.crc32(raw))
        start += row.n_tokens
    assert tokens.keys() == texts.keys()
    one = token_store.read_tokens(spark, scratch_dir + "/store", [15])
    assert [r.tokens for r in one.collect()] == [tokens[15]]
    assert "PushedFilters: [In(doc_id" in one._jdf.queryExecution().toString() or "EqualTo(doc_id,15)" in one._jdf.queryExecution().toString()
    token_store.write_tokens(empty, scratch_dir + "/none", tokenizer("word_bpe_49k.json"))
    assert token_store.token_index(token_store.read_tokens(spark, scratch_dir + "/none")).count() == 0


def test_packing_keeps_every_token_once(docs, empty, texts):
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), window=64).collect()
    for doc_id in texts:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert sum(p.length for p in own) == own[0].doc_tokens and all(len(p.token_ids) == 4 * p.length for p in own)
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)]).tolist()[:-1] and sum(parts[-1]) <= 64
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(3).integers(1, 65, 400)
    numbers, offsets, count = packing.best_fit_decreasing(lengths, 64)
    free, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [f for f in free if f >= lengths[i]]
        room = min(fits) if fits else 64
        if fits:
            free.remove(room)
        expected[i] = 64 - room
        free.append(room - lengths[i])
    assert count == len(free) and offsets.tolist() == [expected[i] for i in range(400)]


def repeated(words):
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    return len({j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)})


def test_quality_measures_and_host_verdicts(spark, docs, empty, texts):
    for row in quality.judge_quality(docs, into="id").collect():
        words, lines = WORD.findall(texts[row.doc_id]), [x for x in texts[row.doc_id].split("\n") if WORD.search(x)]
        assert (row.id.n_words, row.id.word_chars) == (len(words), sum(map(len, words)))
        assert row.id.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[row.doc_id]))
        assert (row.id.n_dup_lines, row.id.n_repeat_words) == (len(lines) - len(set(lines)), repeated(words))
        assert row.quality == "clash"
    good = " ".join(f"w{i}" for i in range(30))
    rows = [("bad", "short")] * 90 + [("bad", good)] * 10 + [("good", good)] * 90 + [("good", "short")] * 10 + [("new", good), ("new", good)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "source string, text string"))
    kept = {(r.source, r.text == good): r.quality.kept for r in judged.collect()}
    assert kept == {("bad", False): False, ("bad", True): False, ("good", True): True, ("good", False): False, ("new", True): True}
    assert quality.judge_quality(empty).count() == 0


def test_every_quality_rule_rejects_documents_of_good_hosts(spark):
    good = " ".join(f"w{i}" for i in range(30))
    junk = {"symbols": good + " " + "#$%" * 20, "duplicate_lines": good + "\nsame" * 4}
    rows = [(good, "host")] * 50 + [(text, "host") for text in junk.values()]
    judged = quality.judge_quality(spark.createDataFrame(rows, "text string, source string")).collect()
    assert {r.text: (r.quality.host_accepted, r.quality.base_failed, r.quality.kept) for r in judged} == {
        good: (True, False, True), **{text: (True, False, False) for text in junk.values()}}
    assert all(r.quality[rule] == (r.text == text) for r in judged for rule, text in junk.items())


def test_shards_are_balanced_and_move_little(spark, empty):
    keys = spark.range(5003).withColumnRenamed("id", "doc_id")
    placed = sharding.shard_documents(keys.union(keys.limit(2)), 7).select("doc_id", "placement.*").collect()
    by_shard = collections.defaultdict(list)
    for r in placed:
        by_shard[r.shard].append(r.slot)
    assert {len(s) for s in by_shard.values()} == {715} and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sum(r.shard != r.home for r in placed) < 0.15 * len(placed)
    assert sharding.shard_documents(empty, 7).count() == 0


def test_archives_give_back_every_capture(spark, scratch_dir):
    big = "<p>WARC/1.0\r\nContent-Length: 3\r\n\r\n" + "ü" * 600 + "</p>"
    rows = [(1, "http://a.test/x?q=1", big), (2, "http://b.test/", big), (3, None, None), (4, "not an address", "short"), (5, "http://c.test", "short")]
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/w")
    got = {int(r.capture_id): r for r in warc.assemble_captures(warc.read_records(spark, scratch_dir + "/w")).collect()}
    assert {i: r.response.record_type for i, r in got.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert got[1].response.refers_to == got[2].response.record_id
    assert bytes(got[2].response.payload).decode() == big and bytes(got[3].response.payload) == b""
    assert all(got[i].response.target_uri == url and got[i].request and got[i].metadata for i, url, _ in rows)


def shingles(text):
    words = WORD.findall(text)
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, bool(words))))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(sum(a.values()) + sum(b.values()) - shared, 1)


def test_near_duplicate_classes_equal_all_pairs(docs, empty, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    classes = {i: i for i in texts}
    for a in texts:
        for b in texts:
            # The first text is NULL, a class of its own.
            if 0 < b < a and (texts[a] == texts[b] or similarity(sets[a], sets[b]) >= 0.8):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = {i: new if c == old else c for i, c in classes.items()}
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == classes
    assert near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("chunk", [1024, 3])
def test_members_outside_the_largest_class_are_compared_with_each_other(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", chunk)
    words = [f"w{i}" for i in range(200)]
    # Twelve copies of one text, then five pairs that are close to each other and not to the copies.
    texts = {i: " ".join(words + [f"end{i}"]) for i in range(12)}
    for i in range(12, 22):
        texts[i] = " ".join(words[:100] + [f"pair{i // 2}.{k}" for k in range(100)] + [f"end{i}"])
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    members = spark.createDataFrame([(i, 1) for i in range(22)], "id long, band long")
    classes = connected_components(spark.createDataFrame([(0, i) for i in range(1, 12)], "a long, b long"))
    links = near_duplicates.links_between_classes(members, classes, near_duplicates.shingle_sets(docs)).collect()
    assert {(min(r), max(r)) for r in links} == {(i, i + 1) for i in range(12, 22, 2)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def without_repeated_windows(texts):
    """(bytes left, number of bytes removed) of each text, by looking at every window in order."""
    seen, left = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        drop = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                drop[i:i + 100] = True
            seen.add(data[i:i + 100])
        left[doc_id] = (bytes(np.frombuffer(data, np.uint8)[~drop]), int(drop.sum()))
    return left


@pytest.mark.parametrize("crowd", [4096, 0])
def test_repeats_equal_a_scan_of_all_windows(docs, empty, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    expected = without_repeated_windows(texts)
    rows = remove_repeats(docs.union(docs.filter("doc_id = 15"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (bytes(r.kept), sum(s.end - s.start for s in r.spans)) == expected[r.doc_id]
    assert remove_repeats(empty).count() == 0


def test_leaks_are_found_and_other_documents_left_alone(spark, docs, empty):
    text = {r.doc_id: r.text for r in docs.collect()}
    item = " ".join(text[27].split()[3:33])
    changed = item.split()
    changed[-1] = "else"
    items = spark.createDataFrame([(1, item), (2, " ".join(changed)), (3, "too short"), (4, None), (5, " ".join(reversed(item.split())))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 3)) for r in find_leaks(docs, items).collect()}
    assert got[27, 1] == (3, 1.0) and got[27, 2] == (3, round(25 / 27, 3))
    assert {d for d, _ in got} <= {d for d in text if text[d] and similarity(shingles(item), shingles(text[d])) > 0}
    assert find_leaks(empty, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_language_model_beats_single_words_on_held_out_text(spark, docs, empty):
    draw = random.Random(1)
    follow = {w: [f"v{draw.randrange(200)}" for _ in range(3)] for w in (f"v{i}" for i in range(200))}
    rows = []
    for i in range(400):
        words = ["v0"]
        while len(words) < 60:
            words.append(draw.choice(follow[words[-1]]))
        rows.append((i, " ".join(words)))
    scores = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    held = scores[scores.held_out]
    assert set(held.doc_id) == {i for i in range(400) if is_held_out(i)} and len(held) > 20
    assert held.score.sum() > 0.45 * held.base_score.sum()
    assert (scores.n_tokens == 61).all() and (scores.train_tokens == 61 * (400 - len(held))).all()
    odd = score_documents(docs).toPandas()
    assert len(odd) == docs.count() and np.isfinite(odd.score).all() and score_documents(empty).count() == 0


PAGE = """<html><head><title>t</title></head><body><div id="top">All offers today</div><nav><a>Home</a></nav>
<div class="ad">Buy</div>{body}<section class="comments"><p>Nice!</p></section><footer>&copy; x</footer>"""


def test_page_text_is_the_article(spark):
    article = "<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four<script>var p='</p>'</script><p>five</p></article>"
    plain = "<div class='post'><p>text {0}</p><p>more</p></div>"
    rows = [(i, f"http://h.test/{i}", PAGE.format(body=plain.format(i))) for i in range(8)]
    rows += [(20, "http://other.test", PAGE.format(body=article)), (21, None, None), (22, "x", ""), (23, "http://cut.test", "<article><p>end &am")]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"text {i}\nmore" for i in range(8)}, 20: "A & B\none two three four\nfive", 21: "", 22: "", 23: "end &am"}
    assert main_text("<p>a<!-- never closed", frozenset()) == "a"


@pytest.mark.parametrize("around", ["<div class='content with-sidebar'>", "<div class='no-sidebar'>", "<div id='header-fixed'>", "<form>"])
def test_names_around_an_article_do_not_drop_it(around):
    assert main_text(f"<body>{around}<article><p>kept</p><div class='share'>gone</div></article>", frozenset()) == "kept"
    assert main_text("<aside><article>gone</article></aside><article>kept</article>", frozenset()) == "kept"


@pytest.mark.parametrize("page, text", [
    ("<article><header><h1>Headline</h1></header><p>body</p></article>", "Headline\nbody"),
    ("<article><div class='market share'>40%</div><section id='related-work'><p>older</p></section></article>", "40%\nolder"),
    ("<body><main></main><div><p>story</p></div><header>gone</header></body>", "story"),
    ("<article>kept<div class='share-buttons'>gone</div><div id='Comments_List'>gone</div><nav>gone</nav></article>", "kept")])
def test_only_plain_names_of_boilerplate_drop_text(page, text):
    assert main_text(page, frozenset()) == text


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, f"http://copies.test/{i}", "<html><body><div class='post'>same text</div></body></html>") for i in range(8)]
    rows += [(i, f"http://mixed.test/{i}", f"<html><body><p>{i}</p></body></html>") for i in range(10, 20)]
    rows += [(i, f"http://mixed.test/{i}", "<html><body><div class='story'>told again</div></body></html>") for i in range(20, 26)]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(8), "same text"), **{i: str(i) for i in range(10, 20)}, **dict.fromkeys(range(20, 26), "told again")}


def test_unchanging_parts_inside_main_are_template(spark):
    page = "<body><main><div class='box'>Read our terms</div><div class='story'><p>{0}</p></div></main><div class='x'>{1}</div></body>"
    rows = [(i, f"http://news.test/{i}", page.format(f"story {i}", "")) for i in range(8)]
    rows += [(i, f"http://copies.test/{i}", page.format("one story", i)) for i in range(10, 18)]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"story {i}" for i in range(8)}, **dict.fromkeys(range(10, 18), "Read our terms\none story")}


def test_digest_of_repeats_is_of_the_bytes_left(docs, texts):
    row = remove_repeats(docs).filter("doc_id = 15").select(F.sha2("kept", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(texts[15].encode()).hexdigest()


def test_passage_beside_other_text_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 50)
    draw = random.Random(2)
    say = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    passage = say(300)
    texts = {i: say(150) + passage + say(150) for i in range(300)}
    expected = without_repeated_windows(texts)
    rows = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.spans)) for r in rows} == expected
    assert sum(n >= 300 for _, n in expected.values()) == 299


def test_few_crowded_segments_do_not_move_the_texts(spark, docs, texts, monkeypatch):
    plans, compare = [], repeats.crowded_windows

    def watched(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return compare(rows)

    monkeypatch.setattr(repeats, "CROWD", 0)
    monkeypatch.setattr(repeats, "crowded_windows", watched)
    expected = without_repeated_windows(texts)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most in (repeats.MAX_BROADCAST_ROWS, 0):
            monkeypatch.setattr(repeats, "MAX_BROADCAST_ROWS", most)
            assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == {i: kept for i, (kept, _) in expected.items()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]


def test_repeats_can_go_by_whole_characters(spark):
    shared = "é" * 60
    rows = [(1, "a" + shared + "b\ufffd"), (2, "日" + shared[:-1] + "è\ufffd" + "本")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()}
    whole = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs, cut_characters=False).collect()}
    assert b"\xa8" in cut[2] and "\ufffd" in whole[2] and whole[2].startswith("日") and whole[2].endswith("\ufffd本")


def test_short_items_are_found_word_by_word(spark):
    docs = spark.createDataFrame([(1, "so Paris France it is"), (2, "france paris"), (3, None), (4, "paris")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "paris france"), (2, "PARIS"), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1, 1, 2, 1.0), (1, 2, 1, 1, 1.0), (2, 2, 1, 1, 1.0), (4, 2, 0, 1, 1.0)}


def test_large_captures_have_files_of_their_own(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_SIZES", [(100, 50), (1 << 20, 1)])
    rows = [(i, "http://a.test", str(i) * (400 if i < 4 else 1)) for i in range(1, 20)]
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch_dir + "/sized")
    records = warc.read_records(spark, scratch_dir + "/sized")
    files = [f for f in os.listdir(scratch_dir + "/sized") if f.endswith(".gz")]
    got = {int(r.capture_id): bytes(r.response.payload).decode() for r in warc.assemble_captures(records).collect()}
    assert got == {i: html for i, _, html in rows} and len(files) == 4


def test_rows_of_one_id_are_dealt_like_others(spark):
    rows = spark.range(4000).select(F.lit(5).cast("long").alias("doc_id"), F.col("id").alias("n")).union(spark.range(2000).selectExpr("id", "0L"))
    placed = sharding.shard_documents(rows, 8).select("placement.shard", "placement.slot").collect()
    assert len(set(placed)) == 6000 and {r.slot for r in placed} == set(range(750))


def test_leaks_equal_searching_every_window(spark):
    draw = random.Random(11)
    say = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    items = {i: say(draw.randint(15, 40)) for i in range(12)}
    common = say(6)
    items |= {20: say(10) + common + say(9), 21: say(10) + common + say(9)}
    texts = {}
    for d in range(60):
        passage = list(items[draw.choice(list(items))])
        if d % 3:
            for _ in range(d % 3):
                passage[draw.randrange(len(passage))] = "other"
        texts[d] = say(draw.randint(0, 80)) + passage + say(draw.randint(0, 80)) + common

    def plain(words, item):
        count = lambda ws: collections.Counter(zip(*(ws[i:] for i in range(5))))
        wanted, best = count(item), 0
        for at in range(max(len(words) - len(item), 0) + 1):
            found = count(words[at:at + len(item)])
            best = max(best, (found & wanted).total() / (found | wanted).total())
        return best

    expected = {(d, i) for d, words in texts.items() for i, item in items.items() if plain(words, item) >= 0.8}
    table = lambda rows, name: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert found == expected and len(found) > 20
