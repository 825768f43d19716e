"""Spark results equal brute-force Python versions on generated inputs."""

import datetime as dt
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodgauge.functions.dates import parse_poll_date
from moodgauge.operators.threads import comment_tree_flatten


def brute_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    forms = [(r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda m: (int(m[3]), int(m[1]), int(m[2]))),
             (r"(\d{4})-(\d{2})-(\d{2})", lambda m: (int(m[1]), int(m[2]), int(m[3]))),
             (r"(\d{1,2})/(\d{1,2})/(\d{2})",
              lambda m: ((2000 if int(m[3]) < 70 else 1900) + int(m[3]), int(m[1]), int(m[2])))]
    for pattern, parts in forms:
        m = re.fullmatch(pattern, t)
        if m:
            try:
                return dt.date(*parts(m))
            except ValueError:
                return None
    return None


digits = st.integers(0, 40).map(str)
date_texts = st.one_of(
    st.none(), st.text(alphabet=" 0123456789/-abTBD", max_size=12),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, st.integers(0, 2100).map(str)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda m, d, y: f" {m}/{d}/{y:02d} ", st.integers(0, 13), st.integers(0, 32), st.integers(0, 99)),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_poll_dates_parse_like_the_rule_says(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_poll_date(F.col("t")).alias("d")).collect()}
    assert got == {i: brute_parse(t) for i, t in enumerate(texts)}


def brute_tree(rows):
    links = {}
    for post, cid, parent in rows:
        links.setdefault(cid, (post, parent))
    levels = {}

    def level(cid, seen=()):
        if cid in levels:
            return levels[cid]
        post, parent = links[cid]
        if parent == f"t3_{post}":
            result = 0
        elif parent.startswith("t1_") and parent[3:] in links and links[parent[3:]][0] == post and cid not in seen:
            up = level(parent[3:], seen + (cid,))
            result = None if up is None else up + 1
        else:
            result = None
        levels[cid] = result
        return result

    return {cid: level(cid) for cid in links if level(cid) is not None}


def random_forest(seed):
    # Made-up reply links: random parents, a few cycles, missing parents and cross-post links.
    rng = random.Random(seed)
    rows = []
    for i in range(120):
        post = f"p{rng.randrange(4)}"
        choice = rng.random()
        if choice < 0.25 or i == 0:
            parent = f"t3_{post}"
        elif choice < 0.9:
            j = rng.randrange(120)
            parent = f"t1_c{j}"
        elif choice < 0.95:
            parent = "t1_gone"
        else:
            parent = f"t3_p{rng.randrange(4)}"
        rows.append((post, f"c{i}", parent))
    return rows


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 10_000))
def test_reply_tree_equals_brute_force(spark, seed):
    rows = random_forest(seed)
    df = spark.createDataFrame([(p, c, q, False, dt.datetime(2024, 1, 1)) for p, c, q in rows],
                               "post_id string, comment_id string, parent_id string, is_placeholder boolean, "
                               "collected_at timestamp")
    got = {r.comment_id: r.level for r in comment_tree_flatten(df).collect()}
    assert got == brute_tree(rows)
