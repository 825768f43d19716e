"""Summary statistics of the daily approval table.

Every poll-day row counts, so longer polls weigh more. The ``since`` variants keep only
days strictly after the cut-off; the filter is on ``date`` and is pushed into the scan
when the approval table is read from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SINCE = dt.date(2009, 1, 1)


def _means():
    return [F.avg("approving").alias("avg_approval"), F.avg("disapproving").alias("avg_disapproval")]


def after(approval: DataFrame, since: dt.date | str = DEFAULT_SINCE) -> DataFrame:
    """Poll-days strictly after the cut-off date."""
    return approval.filter(F.col("date") > F.lit(since).cast("date"))


def approval_summary(approval: DataFrame) -> DataFrame:
    """Mean, minimum and maximum approval and disapproval over all poll-days."""
    return approval.agg(
        *_means(),
        F.min("approving").alias("min_approval"), F.max("approving").alias("max_approval"),
        F.min("disapproving").alias("min_disapproval"), F.max("disapproving").alias("max_disapproval"),
    )


def approval_by_party(approval: DataFrame) -> DataFrame:
    """Mean approval and disapproval per party (NULL party is its own group)."""
    return approval.groupBy("party").agg(*_means())


def approval_by_year(approval: DataFrame) -> DataFrame:
    """Mean approval and disapproval per calendar year, in year order."""
    return approval.groupBy(F.year("date").alias("year")).agg(*_means()).orderBy("year")


def approval_by_party_year(approval: DataFrame) -> DataFrame:
    """Mean approval and disapproval per party and year, in that order."""
    return (approval.groupBy("party", F.year("date").alias("year")).agg(*_means())
            .orderBy("party", "year"))


def approval_summary_since(approval: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """The overall summary over poll-days after the cut-off."""
    return approval_summary(after(approval, since))


def approval_by_party_since(approval: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Party means over poll-days after the cut-off."""
    return approval_by_party(after(approval, since))


def approval_by_year_since(approval: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Yearly means over poll-days after the cut-off."""
    return approval_by_year(after(approval, since))


def approval_by_party_year_since(approval: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Party and year means over poll-days after the cut-off."""
    return approval_by_party_year(after(approval, since))
