"""Scraped polls to the daily approval table, with validation of each poll row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.dates import parse_poll_date, repair_start_date, week_monday
from moodgauge.operators.normalize import first_failing_rule
from moodgauge.schemas import APPROVAL_COLUMNS


def parse_poll_periods(polls: DataFrame) -> DataFrame:
    """Add ``start_parsed``/``end_parsed`` after repairing known bad cells."""
    return polls.withColumns({
        "start_parsed": parse_poll_date(repair_start_date(F.col("start_date"))),
        "end_parsed": parse_poll_date(F.col("end_date")),
    })


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


def poll_rules():
    """Checks of a parsed poll row, in the order they are reported."""
    return [
        ("missing_start", _blank(F.col("start_date"))),
        ("bad_start", F.col("start_parsed").isNull()),
        ("missing_end", _blank(F.col("end_date"))),
        ("bad_end", F.col("end_parsed").isNull()),
        ("reversed", F.col("end_parsed") < F.col("start_parsed")),
    ]


def validate_polls(polls: DataFrame) -> DataFrame:
    """One row per poll row with the parsed dates, ``status`` and the first failing ``reason``."""
    parsed = parse_poll_periods(polls)
    reason = first_failing_rule(poll_rules())
    return parsed.select(
        "term", "start_date", "end_date", "start_parsed", "end_parsed",
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def term_party(polls: DataFrame, terms: DataFrame) -> DataFrame:
    """Tag each poll with its term's party.

    ``terms`` has one row per term of office; the planner broadcasts it because its
    measured size is under the broadcast threshold, and would shuffle-join it otherwise.
    """
    return polls.join(terms.select("term", "party"), "term", "left")


def valid_period():
    """Whether a parsed poll row has field days: both dates, in order."""
    return (F.col("start_parsed").isNotNull() & F.col("end_parsed").isNotNull()
            & (F.col("end_parsed") >= F.col("start_parsed")))


def expand_to_days(polls: DataFrame, keep: tuple[str, ...] = ("approving", "disapproving", "unsure", "party")) -> DataFrame:
    """One row per calendar day of each valid poll period, start and end inclusive.

    Missing or reversed periods give no rows (``sequence`` would count backwards).
    """
    return polls.filter(valid_period()).select(
        F.explode(F.sequence(F.col("start_parsed"), F.col("end_parsed"))).alias("date"), *keep)


def approval_daily(polls: DataFrame, terms: DataFrame) -> DataFrame:
    """Daily approval: one row per poll per field day with the term's party; date is not unique."""
    parsed = parse_poll_periods(polls)
    return expand_to_days(term_party(parsed, terms)).select(*APPROVAL_COLUMNS)


def approval_daily_mean(approval: DataFrame) -> DataFrame:
    """One reading per calendar day: poll-days, mean approval and disapproval, distinct parties."""
    return approval.groupBy("date").agg(
        F.count(F.lit(1)).alias("poll_days"),
        F.avg("approving").alias("avg_approving"),
        F.avg("disapproving").alias("avg_disapproving"),
        F.countDistinct("party").alias("parties"),
    )


def approval_weekly_by_party(approval: DataFrame) -> DataFrame:
    """Mean approval per Monday-started week and party (NULL party is its own group)."""
    return approval.groupBy(week_monday(F.col("date")).alias("week"), "party").agg(
        F.avg("approving").alias("approving"),
        F.count(F.lit(1)).alias("poll_days"),
    )
