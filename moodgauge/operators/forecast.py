"""Does forum sentiment help to forecast approval? A yearly test that only ever looks back."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.dates import week_monday
from moodgauge.operators.features import party_code
from moodgauge.operators.reports import era_of
from moodgauge.operators.tables import union_all
from moodgauge.operators.weekly import WEEKLY_COLUMNS

BACKTEST_COLUMNS = "year int, n_train long, n_test long, model_mae double, baseline_mae double"


def forecast_rows(approval_weekly: DataFrame, weekly_monday: DataFrame) -> DataFrame:
    """Weekly approval per party beside the party's approval of the week before and the sentiment known by then.

    Weeks without either are left out. One row per calendar week and party.
    """
    readings = approval_weekly.filter(F.col("party").isNotNull() & F.col("approving").isNotNull()).select(
        "week", "party", "approving")
    earlier = readings.select(F.date_add("week", 7).alias("week"), "party", F.col("approving").alias("prev_approving"))
    return readings.join(earlier, ["week", "party"]).join(
        weekly_monday.withColumnRenamed("week_start_date", "week"), "week").select(
        F.year("week").alias("year"), "week", "party", "approving", "prev_approving", *WEEKLY_COLUMNS)


def approval_forecast_backtest(rows: DataFrame) -> DataFrame:
    """Per calendar year: the error of a regression fitted on all earlier years, and of last week's approval as forecast.

    ``rows`` are those of ``forecast_rows``, written once; each year fits a fresh model on them.
    The number of years and the size of the table are bounded by the calendar.
    """
    inputs = ["prev_approving", *WEEKLY_COLUMNS]
    rows = rows.coalesce(1)
    sizes = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
    results = []
    for year in sorted(sizes):
        before = rows.filter(F.col("week") < F.lit(dt.date(year, 1, 1)))
        test = rows.filter(F.col("year") == year)
        n_train = sum(n for y, n in sizes.items() if y < year)
        if n_train:
            # The slight penalty settles measures that are sums of others.
            line = LinearRegression(labelCol="approving", regParam=1e-3)
            test = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), line]).fit(before).transform(test)
        else:
            test = test.withColumn("prediction", F.lit(None).cast("double"))
        results.append(test.agg(
            F.lit(year).alias("year"), F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(F.col("prediction") - F.col("approving"))).alias("model_mae"),
            F.avg(F.abs(F.col("prev_approving") - F.col("approving"))).alias("baseline_mae")))
    return union_all(*results) if results else rows.sparkSession.createDataFrame([], BACKTEST_COLUMNS)


def unpolled_weeks(features: DataFrame, approval: DataFrame, terms: DataFrame) -> DataFrame:
    """Feature rows of the weeks without an approval value, with the party in office and the last polled week before.

    All tables here have one row per calendar week, so one ordered window over them is cheap.
    """
    polled = features.filter(F.col("approving").isNotNull()).select("week")
    weeks = features.join(polled, "week", "left_anti").dropDuplicates(["week"]).drop("party", "approving", "era")
    readings = approval.filter(F.col("approving").isNotNull()).groupBy(week_monday(F.col("date")).alias("week")).agg(
        F.avg("approving").alias("mean"))
    known = readings.select("week", F.struct("week", "mean").alias("reading")).unionByName(
        weeks.select("week"), allowMissingColumns=True)
    last = F.last("reading", ignorenulls=True).over(Window.orderBy("week"))
    before = known.withColumn("last", last).filter(F.col("reading").isNull()).select(
        "week", F.col("last.week").alias("last_week"), F.col("last.mean").alias("last_approving"))
    rows = era_of(weeks.join(before, "week"), terms, "week", "party")
    return rows.withColumn("party", party_code(F.col("party")))
