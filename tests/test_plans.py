"""The physical plans are the ones wanted at scale."""

import contextlib
import datetime as dt
import io


from moodgauge.operators import limits
from moodgauge.operators.normalize import comment_normalize
from moodgauge.plans import collection, sentiment
from moodgauge.sources import tables
from tests.conftest import data_dir

D = data_dir("sf0.001")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_stays_in_the_jvm(spark):
    p = plan(sentiment.scored_comment_rows(spark, D))
    assert "EvalPython" not in p and "PythonUDF" not in p and "aggregate(" in p


def test_time_window_reaches_the_parquet_scan(spark):
    p = plan(collection.date_range_filter(spark, D, dt.date(2020, 1, 1), dt.date(2021, 1, 1)))
    assert "LessThanOrEqual(created_utc,1609459200)" in p and "GreaterThanOrEqual(created_utc,1577836800)" in p


def test_per_post_cap_is_cut_before_the_shuffle(spark):
    p = plan(limits.comment_limit(comment_normalize(tables.raw_comments(spark, D)), 20))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark):
    from moodgauge.plans.approval import approval_rows
    p = plan(approval_rows(spark, D).groupBy("party").count())
    assert "ReadSchema: struct<term:string,start_date:string,end_date:string>" in p
