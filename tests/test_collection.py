"""Collection jobs keep everything that matches unless the caller asks for a window or a cap."""

import datetime as dt

from moodgauge.operators.community import weekly_distinct_authors_approx
from moodgauge.operators.reports import CORRELATION_VARIABLES, correlation_matrix
from moodgauge.plans import approval, collection, ingest
from tests.conftest import data_dir

D = data_dir("sf0.001")


def test_no_window_and_no_cap_by_default(spark):
    everything = collection.comment_collection(spark, D, query="")
    capped = collection.comment_collection(spark, D, query="", n=1)
    assert everything.count() > capped.count() == capped.select("post_id").distinct().count()
    dates = collection.date_range_filter(spark, D)
    assert dates.count() == collection.date_range_filter(spark, D, start=dt.date(1990, 1, 1)).count()


def test_recency_period_instead_of_a_window(spark):
    when = {"period": "year", "as_of": dt.datetime(2024, 11, 30), "query": ""}
    posts = collection.post_collection(spark, D, **when)
    first, last = posts.selectExpr("min(created_utc)", "max(created_utc)").first()
    assert dt.datetime(2023, 11, 30) <= first <= last <= dt.datetime(2024, 11, 30)
    comments = collection.comments_for_posts(spark, D, **when)
    assert collection.comment_collection(spark, D, **when).count() <= comments.count()


def test_correlations_of_an_empty_table_have_all_rows(spark):
    empty = spark.createDataFrame([], ", ".join(f"{v} double" for v in CORRELATION_VARIABLES))
    got = correlation_matrix(empty).collect()
    assert len({(r.row_name, r.col_name) for r in got}) == len(got) == 36
    assert all(r.correlation is None for r in got)


def test_cells_that_only_start_like_a_number_are_missing(spark):
    # A made-up results page with cells that are no numbers.
    cells = ["45", "45d", "NaN", "4.5", ".5", "1e3", ""]
    rows = "".join(f"<tr><td>1/1/2020</td><td>1/2/2020</td><td>{c}</td><td>1</td><td>1</td></tr>" for c in cells)
    heads = "".join(f"<th>{h}</th>" for h in ("Start Date", "End Date", "Approving", "Disapproving", "Unsure/No Data"))
    page = spark.createDataFrame([(1, "T2017", f"<table><tr>{heads}</tr>{rows}</table>")], "page_id long, term string, html string")
    assert sorted(r.approving or 0 for r in approval.poll_rows_from_pages(page).collect()) == [0, 0, 0, 0, 0.5, 4.5, 45]


def test_author_counts_of_small_weeks_are_exact(spark):
    rows = [(f"a{i % (w + 1)}", dt.datetime(2020, 1, 6) + dt.timedelta(weeks=w)) for w in range(40) for i in range(60)]
    df = spark.createDataFrame(rows, "author string, created_utc timestamp_ntz")
    assert {r.week: r.approx_authors for r in weekly_distinct_authors_approx(df).collect()} == {w + 2: w + 1 for w in range(40)}


def test_a_second_load_appends_only_new_files(spark):
    counts = [ingest.raw_ingest_restart(spark, D, until, "again_").collect() for until in ("20180101_000000", None, None)]
    assert counts[0][0].row_count < counts[1][0].row_count
    assert counts[1] == counts[2]


def test_recency_bounds_reach_the_scan(spark):
    plan = collection.recency_filter(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_utc," in plan
