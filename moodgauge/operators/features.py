"""The model's weekly feature table and its stratified split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.operators.reports import era_of

FEATURE_PREFIX = "sentiment_"
# Pivoting makes one column per community; this many is the most a feature table may have.
MAX_COMMUNITIES = 2000
PARTY_CODES = {"D": 0, "R": 1}
# Eras of office and the day each began.
FIRST_ERA = "era1"
ERA_STARTS = [("2017-01-20", "era2"), ("2021-01-20", "era3"), ("2025-01-20", "era4")]


def community_pivot(weekly: DataFrame, communities: list[str] | None = None) -> DataFrame:
    """One ``sentiment_<community>`` column per community in sorted order; absent cells stay NULL.

    The community list is small by nature and is looked up once (bounded and checked) unless
    given; NULL communities never become a column.
    """
    if communities is None:
        found = (weekly.filter(F.col("subreddit").isNotNull()).select("subreddit").distinct()
                 .limit(MAX_COMMUNITIES + 1).collect())
        if len(found) > MAX_COMMUNITIES:
            raise ValueError(f"more than {MAX_COMMUNITIES} communities; pass the list to pivot explicitly")
        communities = sorted(r.subreddit for r in found)
    communities = sorted(communities)
    wide = (weekly.filter(F.col("subreddit").isNotNull())
            .groupBy("week").pivot("subreddit", communities).agg(F.first("sentiment")))
    return wide.select("week", *[F.col(f"`{c}`").alias(FEATURE_PREFIX + c) for c in communities])


def party_code(party) -> F.Column:
    """Party letter as the model's number: D is 0, R is 1, anything else NULL."""
    out = F.lit(None).cast("int")
    for name, code in PARTY_CODES.items():
        out = F.when(party == name, F.lit(code)).otherwise(out)
    return out


def feature_matrix(community_weekly: DataFrame, approval_weekly: DataFrame, terms: DataFrame,
                   communities: list[str] | None = None) -> DataFrame:
    """Per sentiment week and party: community sentiment columns, encoded party, approval, era.

    A week polled under both parties gives two rows; a week without polls keeps one row
    with NULL party and approval. The era is that of the term in office on the week's Monday.
    """
    wide = community_pivot(community_weekly, communities)
    labels = approval_weekly.select("week", "party", "approving")
    joined = wide.join(labels, "week", "left")
    feats = [c for c in wide.columns if c.startswith(FEATURE_PREFIX)]
    out = joined.select("week", *feats, party_code(F.col("party")).alias("party"), "approving")
    return era_of(out, terms, "week")


def era_of_week(week) -> F.Column:
    """The era of a week by the fixed days on which eras began."""
    out = F.lit(FIRST_ERA)
    for began, era in ERA_STARTS:
        out = F.when(week >= F.lit(began).cast("date"), F.lit(era)).otherwise(out)
    return out


def era_feature_rows(community_weekly: DataFrame, approval_weekly: DataFrame, era: str) -> DataFrame:
    """Weekly sentiment of every community in one era, beside each party's approval of the week.

    A week polled under both parties gives two rows a community, one without polls a row with NULLs.
    """
    rows = community_weekly.withColumn("era", era_of_week(F.col("week"))).filter(F.col("era") == era)
    return rows.join(approval_weekly.select("week", "party", "approving"), "week", "left").select(
        "week", "era", "subreddit", "sentiment", party_code(F.col("party")).alias("party"), "approving")


def feature_columns(features: DataFrame) -> list[str]:
    """The model's feature columns: every community sentiment column and the party."""
    return [c for c in features.columns if c.startswith(FEATURE_PREFIX)] + ["party"]


def era_counts(features: DataFrame) -> DataFrame:
    """Feature rows per era, largest first."""
    return features.groupBy("era").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "era")


def stratified_split(features: DataFrame, test_fraction: float = 0.2, seed: int = 10,
                     strata: str = "era") -> DataFrame:
    """Mark ``round(test_fraction * n)`` rows of every stratum as test, halves rounding up.

    Rows are ranked by a hash of (week, party, seed), so the split depends only on the rows
    and the seed, never on partitioning or order. The feature table has one row per week
    and party, so each stratum is bounded by the calendar.
    """
    rows = features.filter(F.col("approving").isNotNull())
    rank_key = F.xxhash64(F.col("week"), F.col("party"), F.lit(seed))
    w = Window.partitionBy(strata).orderBy(rank_key, F.col("week"), F.col("party").asc_nulls_first())
    n = F.count(F.lit(1)).over(Window.partitionBy(strata))
    n_test = F.floor(F.lit(test_fraction) * n + F.lit(0.5))
    return rows.withColumn("is_test", F.row_number().over(w) <= n_test)
