"""The approval regressor learns a planted signal; the split and metrics obey their laws."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodgauge.operators import features, forecast, model
from moodgauge.operators.weekly import WEEKLY_COLUMNS
from moodgauge.plans import model as model_jobs


def planted(spark, n=160, seed=7):
    # Made-up weekly features where approval depends on two community sentiments.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.uniform(-1, 1), rng.uniform(-1, 1)
        c = None if i % 9 == 0 else rng.uniform(-1, 1)
        party = i % 2
        approving = 45 + 8 * a - 5 * b + 2 * party + rng.gauss(0, 0.5)
        rows.append((dt.date(2010, 1, 4) + dt.timedelta(weeks=i // 2), a, b, c, party, approving, f"era{i % 4}"))
    return spark.createDataFrame(rows, "week date, sentiment_a double, sentiment_b double, sentiment_c double, "
                                       "party int, approving double, era string")


def test_fit_predicts_every_labelled_row_better_than_the_mean(spark, scratch_dir):
    df = planted(spark).withColumns({"sentiment_d.e`f": F.lit(None).cast("double"), "approving": F.when(F.col("party") < 1, F.col("approving"))})
    labelled = df.filter("approving is not null")
    model_jobs.save_approval_model(df, scratch_dir + "/model", maxIter=10)
    predicted = PipelineModel.load(scratch_dir + "/model").transform(labelled)
    m = predicted.agg(F.avg((F.col("prediction") - F.col("approving")) ** 2).alias("mse"),
                      F.var_pop("approving").alias("var"), F.count("prediction").alias("n")).first()
    assert m.n == labelled.count() == 80 and m.mse < m.var / 2


def test_fit_without_any_feature_value_predicts_the_mean(spark, scratch_dir):
    df = planted(spark).select("week", F.lit(None).cast("int").alias("party"), "approving")
    fitted = model_jobs.save_approval_model(df, scratch_dir + "/model", maxIter=2)
    mean = df.agg(F.avg("approving")).first()[0]
    assert fitted.transform(df).agg(F.min("prediction"), F.max("prediction")).first() == pytest.approx((mean, mean))
    assert model_jobs.save_approval_model(df.limit(0), scratch_dir + "/none") is None and not os.path.exists(scratch_dir + "/none")


def test_holdout_keeps_rows_with_gaps_and_has_positive_r2(spark):
    split = features.stratified_split(planted(spark))
    train, test = split.filter("not is_test"), split.filter("is_test")
    predicted = model.fit_regressor(train, features.feature_columns(split)).transform(test)
    metrics = model.regression_metrics(predicted, train.count()).first()
    assert metrics.n_train + metrics.n_test == 160 and metrics.n_test == test.count()
    assert metrics.rmse == pytest.approx(metrics.mse ** 0.5) and metrics.r2 > 0
    assert predicted.filter(F.col("sentiment_c").isNull()).count() > 0


def test_empty_test_split_gives_null_metrics(spark):
    empty = planted(spark).limit(0).withColumn("prediction", F.lit(1.0))
    m = model.regression_metrics(empty, 10).first()
    assert m.n_test == 0 and m.mse is None and m.r2 is None


def test_holdout_without_labelled_rows_reports_null_metrics(spark, scratch_dir):
    # Made-up landed tables with comments but no polls, so no feature row has a label.
    d = os.path.join(scratch_dir, "tables")
    from tests.conftest import data_dir
    for name in ("raw_posts", "raw_comments", "poll_pages", "terms", "lexicon"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(
            os.path.join(d, f"{name}.parquet"))
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "polls.parquet")).limit(0).write.parquet(
        os.path.join(d, "polls.parquet"))
    m = model_jobs.approval_model_holdout(spark, d).first()
    assert m.n_train == 0 and m.n_test == 0 and m.mse is None and m.r2 is None


def weekly_forecast_rows(spark, change_after=None):
    # Made-up weeks in which approval follows this week's sentiment and not last week's approval.
    draw = random.Random(4)
    rows, before = [], 50.0
    for i in range(156):
        week = dt.date(2018, 1, 1) + dt.timedelta(weeks=i)
        metrics = [draw.uniform(-1, 1) for _ in WEEKLY_COLUMNS]
        approving = 45 + 10 * metrics[0] + draw.gauss(0, 0.5)
        if change_after and week >= change_after:
            approving = draw.uniform(0, 100)
        rows.append((week.year, week, "D", approving, before, *metrics))
        before = approving
    return spark.createDataFrame(rows, "year int, week date, party string, approving double, prev_approving double, "
                                 + ", ".join(f"{c} double" for c in WEEKLY_COLUMNS))


def test_backtest_sees_only_earlier_years(spark):
    found = {r.year: r for r in forecast.approval_forecast_backtest(weekly_forecast_rows(spark)).collect()}
    assert (found[2018].n_train, found[2018].model_mae) == (0, None) and found[2018].baseline_mae > 0
    assert all(found[y].model_mae < found[y].baseline_mae / 2 and found[y].n_train == 52 * (y - 2018) + (y > 2018) for y in (2019, 2020))
    changed = forecast.approval_forecast_backtest(weekly_forecast_rows(spark, dt.date(2020, 1, 1))).collect()
    assert [r for r in changed if r.year < 2020] == [found[2018], found[2019]]
    assert forecast.approval_forecast_backtest(weekly_forecast_rows(spark).limit(0)).count() == 0


def test_unpolled_weeks_take_the_party_in_office_and_the_last_reading(spark):
    # Made-up weeks: the second and the last have no poll.
    day = lambda n: dt.date(2021, 1, 4) + dt.timedelta(days=n)
    rows = spark.createDataFrame([(day(0), 0.1, 1, 40.0, "a"), (day(7), 0.2, None, None, "a"), (day(14), 0.3, 0, 50.0, "b"),
                                  (day(14), 0.3, 1, 52.0, "b"), (day(21), 0.4, None, None, None)],
                                 "week date, sentiment_x double, party int, approving double, era string")
    approval = spark.createDataFrame([(day(1), 39.0), (day(2), 41.0), (day(15), 51.0), (day(8), None)], "date date, approving double")
    terms = spark.createDataFrame([("R", dt.date(2017, 1, 20), day(16)), ("D", day(16), None)], "party string, took_office date, left_office date")
    found = forecast.unpolled_weeks(rows, approval, terms).orderBy("week").collect()
    assert [(r.week, r.party, r.last_week, r.last_approving, r.sentiment_x) for r in found] == [
        (day(7), 1, day(0), 40.0, 0.2), (day(21), 0, day(14), 51.0, 0.4)]
