"""Learned quality, hard negatives, aligned tokenizers and the language model against plain versions.

All texts, labels and vectors here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import weakref

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodgauge.llm import language_model
from moodgauge.llm.alignment import align_documents, overlap_links
from moodgauge.llm.hard_negatives import mine_hard_negatives
from moodgauge.llm.language_model import is_held_out, score_documents
from moodgauge.llm.quality_model import grow_trees, score_quality


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_model_tells_held_out_junk_from_text(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(800):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(40, 90)))
        good = i % 4 > 0
        rows.append((i, text if good else draw.choice([text.replace("a", "#$"), "buy now " * 30, text[:60] + "\n" + "same line\n" * 20]), "clash"))
        labels.append((i, int(good)))
    rows += [(900, None, "x"), (901, "", "x"), (902, "y" * 300_000, "x"), (902, "y", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    known = spark.createDataFrame(labels + [(903, 1), (901, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, known, F.col("doc_id") % 5 > 0).collect()}
    assert scores.keys() == {r[0] for r in rows} and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 > 0) for i in range(0, 800, 5)]
    assert sum(right) >= 0.97 * len(right)
    assert {r.score for r in score_quality(docs, known.limit(0), F.lit(True)).collect()} == {0.5}
    assert score_quality(docs.limit(0), known, F.lit(True)).count() == 0


def test_flattened_trees_fit_a_rule_of_two_columns():
    rows = np.random.default_rng(1).uniform(size=(3000, 4))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    trees = grow_trees(rows[:2000], labels[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


def plain_negatives(rows, anchors):
    rows = {i: (label, np.floor(256 * np.array(v))) for i, v, label in rows if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & rows.keys():
        scores = sorted((-int(v @ rows[a][1]), i, label == rows[a][0]) for i, (label, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(n, i) for n, i, same in scores if not same and -30 * p <= -100 * n <= -90 * p][:10]
            found |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(inside)}
    return found


def test_hard_negatives_equal_comparing_everything(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8)).tolist(), int(draw.integers(3))) for i in range(600)]
    rows += [(i + 700, rows[i][1], (rows[i][2] + 1) % 3) for i in range(0, 60, 2)]
    rows += [(800, None, 1), (801, [1.0] * 8, None), (802, [1.0] * 7 + [None], 1), (803, [float("nan")] * 8, 1), (804, [0.0] * 8, 2),
             (805, [float("inf")] + [0.0] * 7, 2), (806, [3.0e5] * 8, 0), (807, [-2.0] * 8, 0)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    found = mine_hard_negatives(df.union(df.limit(5)), F.col("vec_id") % 9 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, set(range(0, 900, 9)))
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0 == mine_hard_negatives(df, F.lit(False)).count()


def plain_alignment(texts):
    byte_level, pieces = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    rows, counts, links = {}, collections.Counter(), {}
    for i, text in texts.items():
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_ends = np.cumsum([len(byte_level.id_to_token(t)) for t in a]).tolist()
        b_ends = np.cumsum([1 if pieces.is_byte(t) else len(pieces.id_to_piece(t).replace("▁", " ").encode()) for t in b]).tolist()
        if text and "▁" in text:
            a, b, a_ends, b_ends = [], [], [], []
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append([[t for t, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))])
            start = end
        links[i] = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links[i]))
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows[i] = len(a), len(b), len(groups), len(links[i]), hashlib.sha256(text.encode()).hexdigest() if groups else ""
    most = collections.Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {i: (*row, sum(counts[k] == most[k[0]] for k in links[i]), sum(counts[k] for k in links[i])) for i, row in rows.items()}


def test_alignment_equals_a_plain_version(spark):
    texts = {1: None, 2: "", 3: " ", 4: "An unbelievably  long-winded (example), don't you think?\n\n\tYes!  ", 5: "a▁b", 6: "日本語 のテスト é e\u0301 \U0001f600",
             7: "<s> plain <|endoftext|> 12345.678", 8: "word " * 3000, 9: "don't you think so", 10: "x\x00y", 11: "x" * 5000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, block string").repartition(3)
    found = align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_alignment(texts)
    assert align_documents(docs.limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def test_overlap_counts_shared_bytes():
    a, b, shared = overlap_links(np.array([3, 2, 4]), np.array([1, 4, 4]))
    assert list(zip(a.tolist(), b.tolist(), shared.tolist())) == [(0, 0, 1), (0, 1, 2), (1, 1, 2), (2, 2, 4)]


def test_language_model_counts_equal_plain_ones(spark):
    draw = random.Random(9)
    texts = {i: " ".join(draw.choice(["A", "b", "c", "dé", "E\t"]) for _ in range(draw.randint(0, 30))) for i in range(60)}
    words = {i: [w.lower() for w in re.findall("[^\x20\x09-\x0d]+", t)] + [None] for i, t in texts.items()}
    known = collections.Counter(w for i, ws in words.items() if not is_held_out(i) for w in ws)
    total = sum(known.values())
    rows = score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()
    assert len(rows) == 60
    for r in rows:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            is_held_out(r.doc_id), len(words[r.doc_id]), sum(known[w] > 0 for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words[r.doc_id]))


def test_language_model_holds_one_block_at_a_time(monkeypatch):
    class Blocks:
        """Stands for a table of blocks and applies a step to them at once."""

        def __init__(self, rows):
            self.rows = rows

        def mapInArrow(self, step, schema):
            return step(iter([self.rows]))

    alive = weakref.WeakSet()

    class Watched(language_model.Block):
        def __init__(self, content):
            assert not alive
            alive.add(self)
            super().__init__(content)

    monkeypatch.setattr(language_model, "Block", Watched)
    sink = pa.BufferOutputStream()
    docs = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a b a", "b c"]})
    with pa.ipc.new_stream(sink, docs.schema) as writer:
        writer.write_batch(docs)
    blocks = pa.RecordBatch.from_pydict({"block": [0, 1, 2], "content": [sink.getvalue().to_pybytes()] * 3})
    assert [set(r.column("block").to_pylist()) for r in language_model.ask(Blocks(blocks), 2)] == [{0}, {1}, {2}]
