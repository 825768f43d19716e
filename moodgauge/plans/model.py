"""Model jobs: the weekly feature table, era counts, the stratified split, the approval regressor."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import ensure_checkpoint_dir, new_scratch_dir
from moodgauge.operators import features as feats
from moodgauge.operators import forecast, model, weekly
from moodgauge.operators.polls import approval_weekly_by_party
from moodgauge.plans import sql_parts as sql
from moodgauge.plans.approval import approval_rows
from moodgauge.plans.community import ENGAGEMENT_PARTS, community_weekly_sentiment
from moodgauge.plans.sentiment import scored_rows
from moodgauge.sources import tables
from moodgauge.sources.catalog import table_overwrite
from moodgauge.sources.scratch import stored

FEATURES_TABLE = "features"
FIT_PREDICTIONS_TABLE = "approval_model_predictions"
HOLDOUT_PREDICTIONS_TABLE = "approval_model_test_predictions"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the model's weekly feature table; return it as written."""
    rows = feats.feature_matrix(
        stored(community_weekly_sentiment(spark, data_dir), "community-weeks"),
        approval_weekly_by_party(approval_rows(spark, data_dir)),
        tables.terms(spark, data_dir))
    return table_overwrite(rows, FEATURES_TABLE)


def era_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per era, largest first."""
    return feats.era_counts(feature_matrix(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 10) -> DataFrame:
    """Labelled feature rows marked train or test, 80/20 within every era, reproducibly."""
    split = feats.stratified_split(feature_matrix(spark, data_dir), test_fraction, seed)
    return split.select("week", "party", "era", "is_test")


def approval_model_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None, **gbt) -> DataFrame:
    """Fit the boosted-tree regressor on every labelled row, save it, return its in-sample predictions.

    Without labelled rows nothing is fitted or saved and the result is empty.
    """
    features = feature_matrix(spark, data_dir)
    fitted = save_approval_model(features, model_dir or new_scratch_dir(spark, "approval-model"), **gbt)
    labelled = features.filter(F.col("approving").isNotNull())
    return table_overwrite(with_prediction(labelled, fitted).select("week", "party", "approving", "prediction"),
                           FIT_PREDICTIONS_TABLE)


def save_approval_model(features: DataFrame, model_dir: str, **gbt) -> PipelineModel | None:
    """Fit on the labelled rows of a feature table and save the model; None when no row has a label."""
    ensure_checkpoint_dir(features.sparkSession)
    labelled = features.filter(F.col("approving").isNotNull())
    if labelled.isEmpty():
        return None
    fitted = model.fit_regressor(labelled, feats.feature_columns(features), **gbt)
    fitted.write().overwrite().save(model_dir)
    return fitted


def with_prediction(rows: DataFrame, fitted: PipelineModel | None) -> DataFrame:
    """Feature rows with the model's ``prediction``, NULL when there is no model."""
    return rows.withColumn("prediction", F.lit(None).cast("double")) if fitted is None else fitted.transform(rows)


def approval_nowcast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict approval for the weeks that have community sentiment but no poll, with a saved model.

    ``model_dir`` is where ``approval_model_fit`` saved its model for these tables; without it the
    model is fitted and saved first.
    """
    features = feature_matrix(spark, data_dir)
    if model_dir is None:
        model_dir = new_scratch_dir(spark, "approval-model")
        save_approval_model(features, model_dir)
    has_model = not features.filter(F.col("approving").isNotNull()).isEmpty()
    unpolled = forecast.unpolled_weeks(features, approval_rows(spark, data_dir), tables.terms(spark, data_dir))
    return with_prediction(unpolled, PipelineModel.load(model_dir) if has_model else None).select(
        "week", "party", "prediction", "last_week", "last_approving")


def era_feature_rows(spark: SparkSession, data_dir: str, era: str = "era4") -> DataFrame:
    """The weekly sentiment of every community in one era, beside the approval of the week."""
    return feats.era_feature_rows(community_weekly_sentiment(spark, data_dir),
                                  approval_weekly_by_party(approval_rows(spark, data_dir)), era)


def approval_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year, whether last week's sentiment helps to forecast approval beyond last week's approval."""
    rows = forecast.forecast_rows(approval_weekly_by_party(approval_rows(spark, data_dir)),
                                  weekly.weekly_sentiment_monday(*scored_rows(spark, data_dir)))
    return forecast.approval_forecast_backtest(stored(rows, "forecast-rows"))


def approval_model_holdout(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           test_fraction: float = 0.2, seed: int = 10, **gbt) -> DataFrame:
    """Train on the stratified training split, keep test predictions, report hold-out metrics."""
    ensure_checkpoint_dir(spark)
    features = feature_matrix(spark, data_dir)
    cols = feats.feature_columns(features)
    split = feats.stratified_split(features, test_fraction, seed).checkpoint()
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    n_train = train.count()
    if n_train == 0:
        empty = split.filter(F.lit(False)).select(F.col("approving"), F.lit(None).cast("double").alias("prediction"))
        return model.regression_metrics(empty, n_train).withColumn("n_test", F.lit(test.count()).cast("long"))
    fitted = model.fit_regressor(train, cols, **gbt)
    fitted.write().overwrite().save(model_dir or new_scratch_dir(spark, "approval-model-holdout"))
    kept = table_overwrite(fitted.transform(test).select("week", "party", "era", "approving", "prediction"),
                           HOLDOUT_PREDICTIONS_TABLE)
    return model.regression_metrics(kept, n_train)


# Reference SQL (DuckDB over the landed tables): feature rows per era. A feature row is a
# following-week Monday with comment sentiment of some community, joined to each (week, party)
# group of approval readings of that week, or kept alone when there is none.
ERA_COUNTS_SQL = sql.with_ctes(sql.COMMENTS, *sql.APPROVAL_PARTS, """feature_weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', c.created_utc) AS DATE) + 7 AS week
  FROM comments_n c JOIN raw_posts p ON p.post_id = c.post_id WHERE p.subreddit IS NOT NULL)""", """labels AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week, party FROM approval)""", """feature_rows AS (
  SELECT w.week, l.party FROM feature_weeks w LEFT JOIN labels l ON l.week = w.week)""",
    """SELECT t.era, count(*) AS rows
FROM feature_rows r LEFT JOIN terms t ON r.week >= t.took_office AND (t.left_office IS NULL OR r.week < t.left_office)
GROUP BY t.era""")

# Reference SQL: every community's weeks in the latest era beside the approval of the week.
ERA_FEATURE_ROWS_SQL = sql.with_ctes(*ENGAGEMENT_PARTS, *sql.APPROVAL_PARTS, """cw AS (
  SELECT CAST(date_trunc('week', created_utc) AS DATE) + 7 AS week, subreddit, avg(polarity * score_z) AS sentiment
  FROM engagement WHERE subreddit IS NOT NULL GROUP BY ALL)""", """wa AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, party, avg(approving) AS approving FROM approval GROUP BY ALL)""",
    """SELECT week, 'era4' AS era, subreddit, sentiment, CASE party WHEN 'D' THEN 0 WHEN 'R' THEN 1 END AS party, approving
FROM cw LEFT JOIN wa USING (week) WHERE week >= DATE '2025-01-20'""")
