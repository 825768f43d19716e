"""DataFrame steps on small rows built here, checked against brute force or stated laws."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodgauge import schemas
from moodgauge.operators import (community, features, filters, limits, polls, reports, snapshots,
                                 threads)
from moodgauge.operators.normalize import comment_normalize, post_normalize, validate_comments
from moodgauge.sources import csv_io, html
from tests.conftest import data_dir

D = dt.date
TS = dt.datetime


def test_poll_periods_expand_to_days(spark):
    p = spark.createDataFrame([
        ("T1", "1/1/2021", "1/3/2021", 40.0, 50.0, None),
        ("T1", "1/5/2021", "1/4/2021", 41.0, 50.0, 9.0),      # reversed
        ("T1", None, "1/4/2021", 42.0, 50.0, 9.0),            # missing start
        ("T1", "12/1/2/021", "12/1/2021", 43.0, None, 9.0),   # known bad cell
        ("T9", "1/1/2021", "1/1/2021", 44.0, 50.0, 9.0),      # term not in terms
        ("T1", "1/1/2021", "1/3/2021", 40.0, 50.0, None),     # exact repeat
    ], schemas.POLLS)
    t = spark.createDataFrame([("T1", "D", D(2021, 1, 20), None, "e")], schemas.TERMS)
    got = Counter(tuple(r) for r in polls.approval_daily(p, t).collect())
    assert got == Counter({
        (D(2021, 1, 1), 40.0, 50.0, None, "D"): 2, (D(2021, 1, 2), 40.0, 50.0, None, "D"): 2,
        (D(2021, 1, 3), 40.0, 50.0, None, "D"): 2, (D(2021, 12, 1), 43.0, None, 9.0, "D"): 1,
        (D(2021, 1, 1), 44.0, 50.0, 9.0, None): 1})
    reasons = {(r.start_date, r.end_date): r.reason for r in polls.validate_polls(p).collect()}
    assert reasons[("1/5/2021", "1/4/2021")] == "reversed" and reasons[(None, "1/4/2021")] == "missing_start"


def test_summaries_are_numeric_and_cut_off_is_strict(spark):
    from moodgauge.operators import summaries
    a = spark.createDataFrame([(D(2009, 1, 1), 100.0, 1.0, None, "R"), (D(2009, 1, 2), 9.0, 2.0, None, "R"),
                               (D(2010, 1, 2), 10.0, 3.0, None, None)], schemas.APPROVAL)
    r = summaries.approval_summary(a).first()
    assert (r.min_approval, r.max_approval) == (9.0, 100.0)
    assert summaries.approval_summary_since(a).first().max_approval == 10.0
    assert {r.party for r in summaries.approval_by_party(a).collect()} == {"R", None}


def test_one_sided_week_is_zero_filled(spark):
    from moodgauge.operators import weekly
    posts = spark.createDataFrame([(TS(2024, 3, 5), 0.4, 10, "positive")],
                                  "created_utc timestamp_ntz, sentiment float, score long, sentiment_category string")
    comments = spark.createDataFrame([], posts.schema)
    r = weekly.weekly_sentiment(posts, comments).first()
    assert r.sentiment_index == pytest.approx(0.2) and r.weighted_sentiment == pytest.approx(0.4)
    assert r.avg_comment_score == 0.0 and r.pct_positive_posts == 1.0


def test_zscore_within_year_and_community(spark):
    rows = [("a", TS(2020, 1, 1), 1), ("a", TS(2020, 2, 1), 2), ("a", TS(2020, 3, 1), 3),
            ("b", TS(2020, 1, 1), 5), ("c", TS(2020, 1, 1), 4), ("c", TS(2020, 2, 1), 4),
            (None, TS(2020, 1, 1), 7), (None, TS(2020, 1, 2), 9)]
    df = spark.createDataFrame([(f"p{i}", f"c{i}", s, t, sc, 0.5) for i, (s, t, sc) in enumerate(rows)],
                               "post_id string, comment_id string, subreddit string, created_utc timestamp_ntz, "
                               "score long, polarity double")
    out = {r.comment_id: r for r in community.comment_engagement_sentiment(df).collect()}
    assert [out[f"c{i}"].score_z for i in range(3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert out["c0"].sentiment_score == pytest.approx(-0.5)
    assert all(out[f"c{i}"].score_z is None for i in (3, 4, 5, 6, 7))


def test_correlation_of_a_constant_column_is_null_and_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.0, 5.0), (None, 1.0, 5.0)], "x double, y double, z double")
    got = {(r.row_name, r.col_name): r.correlation for r in reports.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(got) == 9 and got[("x", "x")] == 1.0 and got[("z", "z")] is None and got[("x", "z")] is None
    assert got[("x", "y")] == got[("y", "x")]
    expected = pd.Series([1.0, 2.0, 3.0]).corr(pd.Series([2.0, 4.5, 5.0]))
    assert got[("x", "y")] == pytest.approx(expected)


def combined_rows(spark, rows):
    return spark.createDataFrame(rows, "week_start_date date, date date, approving double, sentiment_index double, "
                                       "pct_positive_posts double, pct_negative_posts double, "
                                       "pct_positive_comments double, pct_negative_comments double")


def test_dashboard_fan_out_repeats_each_reading_by_its_week(spark):
    wk = D(2025, 1, 22)
    rows = [(wk, D(2025, 1, 20 + i), 40.0 + i, 0.1, 0.5, 0.2, 0.4, 0.3) for i in range(3)]
    rows.append((D(2025, 1, 29), D(2025, 1, 29), 50.0, None, None, None, None, None))
    df = combined_rows(spark, rows)
    fanned = reports.dashboard_table(df, df)
    assert fanned.count() == 10
    assert Counter(r.approving for r in fanned.collect())[40.0] == 3
    assert reports.dashboard_table(df, df, fan_out=False).count() == 4


def test_dashboard_of_a_crowded_week_is_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "DASHBOARD_ROWS_PER_TASK", 10_000)
    week = [(D(2025, 1, 22), D(2025, 1, 20), float(i), 0.1, 0.5, 0.2, 0.4, 0.3) for i in range(300)]
    df = combined_rows(spark, week).coalesce(1)
    parts = [r["count"] for r in reports.dashboard_table(df, df).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 300 * 300
    assert len(parts) == 10 and max(parts) <= 2 * 10_000


def test_change_view_is_deterministic_with_ties(spark):
    wk = D(2025, 1, 22)
    z = (0.0, 0.0, 0.0, 0.0)
    rows = [(wk, D(2025, 1, 20), 40.0, 0.1, *z), (wk, D(2025, 1, 20), 40.0, 0.1, *z),
            (wk, D(2025, 1, 21), 42.0, 0.1, *z), (D(2025, 1, 29), D(2025, 1, 27), None, 0.3, *z),
            (D(2025, 2, 5), D(2025, 2, 3), 45.0, None, *z)]
    df = combined_rows(spark, rows).repartition(3)
    got = sorted(((r.approving, r.prev_approval_rating, r.approval_rating_change, r.sentiment_change)
                  for r in reports.approval_change(df).collect()), key=str)
    assert got == sorted([(40.0, 40.0, 0.0, 0.0), (42.0, 40.0, 2.0, 0.0), (None, 42.0, None, pytest.approx(20.0))],
                         key=str)


def test_exact_caps_match_brute_force_with_and_without_salting(spark):
    rows = [(f"p{i % 3 if i % 5 else 0}", f"c{i:03d}", TS(2024, 1, 1 + i % 20), i % 7, f"b{i % 4}", i % 3)
            for i in range(300)]
    df = spark.createDataFrame(rows, "post_id string, comment_id string, created_utc timestamp_ntz, score long, "
                                     "body string, depth int")
    pdf = pd.DataFrame(rows, columns=df.columns)
    pdf["neg_score"] = -pdf["score"]
    brute = (pdf.sort_values(["depth", "created_utc", "comment_id", "neg_score", "body"])
             .groupby("post_id").head(25))
    want = sorted(brute["comment_id"])
    assert sorted(r.comment_id for r in limits.comment_limit(df, 25).collect()) == want
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        assert sorted(r.comment_id for r in limits.comment_limit(df, 25).collect()) == want
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_post_cap_is_exact_across_communities(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_posts.parquet"))
    posts = post_normalize(raw)
    names = [r.subreddit for r in posts.select("subreddit").distinct().limit(3).collect()]
    assert limits.post_limit(posts, names, 2).count() == 2
    assert limits.post_limit(posts, names, 10**6).count() == posts.filter(F.col("subreddit").isin(names)).count()


def test_date_bounds_keep_only_the_first_instant_of_the_end_day(spark):
    df = spark.createDataFrame([(TS(2024, 1, 2, 0, 0, 0),), (TS(2024, 1, 2, 0, 0, 1),), (TS(2023, 12, 31),)],
                               "created_utc timestamp_ntz")
    kept = [r.created_utc for r in filters.date_range_filter(df, D(2024, 1, 1), D(2024, 1, 2)).collect()]
    assert kept == [TS(2024, 1, 2)]
    raw = spark.createDataFrame([(1704153600,), (1704153601,)], "created_utc long")
    assert filters.epoch_bounds_filter(raw, D(2024, 1, 1), D(2024, 1, 2)).count() == 1


def test_recency_periods(spark):
    as_of = TS(2024, 3, 31, 12)
    df = spark.createDataFrame([(TS(2024, 3, 31, 11, 30),), (TS(2024, 3, 30, 13),), (TS(2024, 2, 29, 12),),
                                (TS(2024, 2, 29, 11, 59),)], "created_utc timestamp_ntz")
    counts = {p: filters.recency_filter(df, p, as_of).count() for p in filters.PERIODS}
    assert counts == {"hour": 1, "day": 2, "week": 2, "month": 3, "year": 4, "all": 4}


def test_post_search_ignores_case_and_needs_every_term(spark):
    df = spark.createDataFrame([("a", "Approval RATING up", ""), ("a", None, "the approval"), ("b", "approval", ""),
                                ("a", "rating", "approval")], "subreddit string, title string, selftext string")
    assert filters.post_search(df, ["a"], "APPROVAL rating").count() == 2
    assert filters.post_search(df, ["a"], "").count() == 3


def tree_rows(spark):
    # Made-up reply links: a chain deeper than any stored depth, a cycle, a missing parent,
    # a parent on another post, a placeholder and a later snapshot of one comment.
    chain = [("p1", f"k{i}", "t3_p1" if i == 0 else f"t1_k{i - 1}", False, TS(2024, 1, 1)) for i in range(15)]
    other = [("p1", "x1", "t1_x2", False, TS(2024, 1, 1)), ("p1", "x2", "t1_x1", False, TS(2024, 1, 1)),
             ("p1", "m1", "t1_gone", False, TS(2024, 1, 1)), ("p2", "o1", "t1_k0", False, TS(2024, 1, 1)),
             ("p1", "h1", "t1_k0", True, TS(2024, 1, 1)), ("p1", "k3", "t1_k2", False, TS(2024, 2, 1))]
    return spark.createDataFrame(chain + other, "post_id string, comment_id string, parent_id string, "
                                               "is_placeholder boolean, collected_at timestamp")


def test_reply_tree_reaches_deep_chains_and_skips_broken_ones(spark):
    tree = {r.comment_id: r.level for r in threads.comment_tree_flatten(tree_rows(spark)).collect()}
    assert tree == {f"k{i}": i for i in range(15)}


def test_latest_snapshot_ignores_order_and_repeats(spark):
    rows = [("a", TS(2024, 1, 1), 1), ("a", TS(2024, 3, 1), 3), ("a", TS(2024, 2, 1), 2), ("b", TS(2024, 1, 1), 5),
            ("b", TS(2024, 1, 1), 5)]
    df = spark.createDataFrame(rows, "post_id string, collected_at timestamp, score long")
    once = sorted(tuple(r) for r in snapshots.latest_snapshot(df, "post_id").collect())
    twice = sorted(tuple(r) for r in snapshots.latest_snapshot(df.unionByName(df).repartition(3), "post_id").collect())
    assert once == twice == [("a", TS(2024, 3, 1), 3), ("b", TS(2024, 1, 1), 5)]
    report = snapshots.duplicate_report(df, "t", "post_id").first()
    assert (report.rows, report.distinct_rows, report.distinct_ids, report.exact_copies, report.later_snapshots,
            report.ids_with_snapshots) == (5, 4, 2, 1, 2, 1)


def test_stratified_split_counts_and_stability(spark):
    rows = [(D(2020, 1, 6) + dt.timedelta(weeks=i), i % 2, 40.0 + i, f"era{i % 3}") for i in range(47)]
    df = spark.createDataFrame(rows, "week date, party int, approving double, era string")
    a = {(r.week, r.party): r.is_test for r in features.stratified_split(df).collect()}
    b = {(r.week, r.party): r.is_test for r in features.stratified_split(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 47
    per_era = Counter(e for (w, p), t in a.items() if t for (w2, p2, _, e) in rows if (w2, p2) == (w, p))
    sizes = Counter(e for *_, e in rows)
    assert per_era == {e: int(0.2 * n + 0.5) for e, n in sizes.items()}
    assert a != {(r.week, r.party): r.is_test for r in features.stratified_split(df, seed=11).collect()}


def test_sketches_stay_within_their_error_bounds(spark):
    d = data_dir("sf0.01")
    comments = comment_normalize(spark.read.parquet(os.path.join(d, "raw_comments.parquet")))
    approx = {(r.year, r.week): r.approx_authors for r in community.weekly_distinct_authors_approx(comments).collect()}
    exact = {(r.year, r.week): r.n for r in comments.filter(F.col("author") != "None").groupBy(
        F.year("created_utc").alias("year"), F.weekofyear("created_utc").alias("week")).agg(
        F.countDistinct("author").alias("n")).collect()}
    assert all(abs(approx[k] - exact.get(k, 0)) <= 0.1 * exact.get(k, 0) for k in approx)
    posts = post_normalize(spark.read.parquet(os.path.join(d, "raw_posts.parquet")))
    q = {r.subreddit: r for r in community.community_score_quantiles_approx(posts).collect()}
    for sub, grp in posts.toPandas().groupby("subreddit"):
        scores = sorted(grp["score"])
        n = len(scores)
        for frac, got in ((0.5, q[sub].p50), (0.9, q[sub].p90), (0.99, q[sub].p99)):
            target = max(1, -(-int(frac * n * 1000) // 1000))
            positions = [i + 1 for i, s in enumerate(scores) if s == got]
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_html_results_table(spark):
    # A made-up results page: lower-case tags, attributes, entities, a notes table after it.
    page = ("<html><body><p>x</p><table class='t'><tr><TH>Start Date</TH><th>End Date</th><th>Approving</th>"
            "<th>Disapproving</th><th>Unsure/No Data</th></tr><tr class='r'><td> 1/2/2020 </td><td>1/3/2020</td>"
            "<td class='n'><b>45</b></td><td>&lt;50&amp;</td><td>&nbsp;</td></tr><tr><th>no data cells</th></tr>"
            "<tr><td>2/2/2020</td><td>2/4/2020</td><td>4</td><td>5</td><td>6</td></tr></table>"
            "<table><tr><td>Note</td><td>ignored</td></tr></table></body></html>")
    pages = spark.createDataFrame([(1, page), (2, "<p>Temporarily unavailable.</p>"), (3, None)],
                                  "page_id long, html string")
    got = [tuple(r) for r in html.html_table_extract(pages).orderBy("row_index").collect()]
    assert got == [(1, 0, "1/2/2020", "1/3/2020", "45", "<50&", ""), (1, 1, "2/2/2020", "2/4/2020", "4", "5", "6")]


def test_collector_csv_dialect_reads_one_row_per_record(spark, scratch_dir):
    # A made-up comment in the collector's dialect: BOM, CRLF, a quoted body spanning lines
    # with blank lines, doubled quotes, curly quotes, a trailing space and an emoji.
    body = '\nFirst line, with "quotes" and ’curly’ ones.\n\n[a link](https://example.org) 😀 '
    csv_text = ('﻿post_id,comment_id,author,created_utc,score,body,permalink,parent_id,is_root,depth\r\n'
                'p1,c1,None,2024-01-02T03:04:05,12,"' + body.replace('"', '""') + '",/r/x/,t3_p1,true,0\r\n')
    path = os.path.join(scratch_dir, "sample.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(csv_text)
    rows = csv_io.csv_scan(spark, path, schemas.COMMENTS).collect()
    assert len(rows) == 1 and rows[0].body == body and rows[0].post_id == "p1" and rows[0].score == 12


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up bodies with the awkward traits of collected text.
    bodies = ['plain', 'with, comma', 'with "quote"', 'two\nlines', 'crlf\r\nline', '  padded  ', 'emoji 😀 ’x’',
              '', None, '﻿bom inside']
    rows = [(f"p{i}", f"c{i}", "a", 1704000000 + i, i, b, "/r/x/", "t3_p", 0, False) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "post_id string, comment_id string, author string, created_utc long, score long, "
                                      "body string, permalink string, parent_id string, depth int, is_placeholder boolean")
    clean = comment_normalize(raw)
    folder = os.path.join(scratch_dir, "csv")
    csv_io.csv_write(clean, folder, files=3)
    back = csv_io.csv_folder_scan(spark, folder, schemas.COMMENTS)
    want = Counter(tuple(None if (c == "body" and v == "") else v for c, v in zip(clean.columns, r))
                   for r in clean.collect())
    assert Counter(tuple(r) for r in back.collect()) == want
    with open([os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")][0], "rb") as fh:
        head = fh.read(200)
    assert head.startswith(b"\xef\xbb\xbfpost_id,") and b"\r\n" in head


def test_comment_validation_rules_in_order(spark):
    raw = spark.createDataFrame([
        ("c1", True, None, None, "bad"), ("c2", False, None, None, "t1_x"), ("c3", False, 1, None, "t3_x"),
        ("c4", False, 1, 2, "T3_x"), ("c5", False, 1, 2, "t3_x"), ("c6", None, 1, 2, None)],
        "comment_id string, is_placeholder boolean, created_utc long, score long, parent_id string")
    got = {r.comment_id: (r.status, r.reason) for r in validate_comments(raw).collect()}
    assert got == {"c1": ("quarantined", "placeholder"), "c2": ("quarantined", "missing_time"),
                   "c3": ("quarantined", "missing_score"), "c4": ("quarantined", "bad_parent"),
                   "c5": ("valid", None), "c6": ("quarantined", "bad_parent")}


def test_repeated_post_rows_multiply_their_comments(spark):
    comments = spark.createDataFrame([("p1", "c1"), ("px", "c2")], "post_id string, comment_id string")
    posts = spark.createDataFrame([("p1", "a"), ("p1", "a")], "post_id string, subreddit string")
    got = Counter(tuple(r) for r in community.comment_community_join(comments, posts).collect())
    assert got == Counter({("p1", "c1", "a"): 2, ("px", "c2", None): 1})
