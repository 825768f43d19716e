"""The collector's selection rules, applied to landed posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = ("hour", "day", "week", "month", "year", "all")
_PERIOD_INTERVAL = {
    "hour": "INTERVAL 1 HOUR",
    "day": "INTERVAL 24 HOURS",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A date (its midnight), a naive datetime or an ISO text as a timestamp without zone."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now() -> dt.datetime:
    """The current UTC wall time without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def post_search(posts: DataFrame, communities: list[str] | None, query: str) -> DataFrame:
    """Posts of the named communities whose title or body contains every query term, ignoring case.

    An empty query keeps every post of the communities; without a list, every named community is searched.
    """
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    body = F.lower(F.coalesce(F.col("selftext"), F.lit("")))
    cond = F.col("subreddit").isin(list(communities)) if communities is not None else F.col("subreddit").isNotNull()
    for term in query.split():
        t = F.lower(F.lit(term))
        cond = cond & (title.contains(t) | body.contains(t))
    return posts.filter(cond)


def date_range_filter(posts: DataFrame, start=None, end=None) -> DataFrame:
    """Posts with ``start <= created_utc <= end``; no lower bound without ``start``; ``end`` defaults to now.

    A date bound means its midnight, so only the first instant of the end day is kept.
    """
    end = utc_now() if end is None else end
    cond = F.col("created_utc") <= ntz_literal(end)
    if start is not None:
        cond = cond & (F.col("created_utc") >= ntz_literal(start))
    return posts.filter(cond)


def recency_filter(posts: DataFrame, period: str, as_of) -> DataFrame:
    """Posts from the last hour, day (24 h), week (7 days), calendar month or year before ``as_of``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    if period == "all":
        return posts
    upper = ntz_literal(as_of)
    lower = upper - F.expr(_PERIOD_INTERVAL[period])
    return posts.filter(F.col("created_utc").between(lower, upper))


def recency_bounds_filter(raw: DataFrame, period: str, as_of) -> DataFrame:
    """Landed posts whose epoch seconds can lie in the period, so that the Parquet scan skips the rest.

    A day is added on both sides, which covers any session time zone; :func:`recency_filter` decides exactly.
    """
    if period not in _PERIOD_INTERVAL:
        return raw
    seconds = lambda t: F.timestamp_diff("SECOND", ntz_literal(dt.datetime(1970, 1, 1)), t)
    upper = ntz_literal(as_of)
    lower = upper - F.expr(_PERIOD_INTERVAL[period])
    return raw.filter(F.col("created_utc").between(seconds(lower) - 86_400, seconds(upper) + 86_400))


def epoch_bounds_filter(raw: DataFrame, start=None, end=None) -> DataFrame:
    """The date range rule on raw epoch seconds, so the bounds reach the Parquet scan.

    ``created_utc`` of clean rows is exactly the epoch second as UTC wall time, so
    ``start <= ts <= end`` holds exactly when ``ceil(start) <= secs <= floor(end)``.
    """
    def epoch(value) -> float:
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value)
        if not isinstance(value, dt.datetime):
            value = dt.datetime(value.year, value.month, value.day)
        return value.replace(tzinfo=dt.timezone.utc).timestamp()

    import math
    end = utc_now() if end is None else end
    cond = F.col("created_utc") <= F.lit(math.floor(epoch(end)))
    if start is not None:
        cond = cond & (F.col("created_utc") >= F.lit(math.ceil(epoch(start))))
    return raw.filter(cond)
