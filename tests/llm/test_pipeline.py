"""The pipeline's stages on documents and a benchmark item made up for the test."""

import random

import corpus_pipeline
from moodgauge.llm.near_duplicates import near_duplicate_classes


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(2000)]
    say = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    item, copied, passage = say(40), say(200), say(60)
    texts = {1: say(150), 2: copied, 3: copied + " end", 4: say(90) + " " + item, 5: "too short", 6: None, 7: passage + " " + say(80),
             8: say(80) + " " + passage, 9: say(5000)}
    rows = [(i, t, "en", f"host{i % 2}", len(t or ""), "more") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, extra string"
    spark.createDataFrame(rows, schema).write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 7, 8, 9}
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert sum(p.length for p in pieces) == sum(tokens.values()) and tokens[8] < 0.75 * tokens[7]


def test_documents_without_an_id_stay_once(spark):
    say = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(None, say("a")), (None, say("b")), (None, say("b")), (None, say("c")), (5, say("c")), (6, say("c"))]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == [say("a"), say("b"), say("c")]
    assert {r.text: r.doc_id for r in kept}[say("c")] == 5 and len({r.doc_id for r in kept}) == 3
    classes = {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs.filter("text like 'c%'")).collect()}
    assert classes == {(None, 5), (5, 5), (6, 5)}
