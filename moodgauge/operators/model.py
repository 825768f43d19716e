"""Boosted-tree regression of weekly approval on community sentiment, with MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tree settings: squared error, 100 rounds, step size 0.1, depth 6.
GBT_PARAMS = {"lossType": "squared", "maxIter": 100, "stepSize": 0.1, "maxDepth": 6}


def gbt(label: str, seed: int = 10, **overrides) -> GBTRegressor:
    """Boosted regression trees with the project's settings, overridable."""
    params = {**GBT_PARAMS, **overrides}
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", seed=seed, **params)


def compact(features: DataFrame) -> DataFrame:
    """The feature table has one row per week and party, bounded by the calendar rather than by
    the volume of text, so boosting runs on a single partition: each of the many rounds then
    costs one task per stage instead of one per shuffle partition."""
    return features.coalesce(1)


def usable_columns(train: DataFrame, cols: list[str]) -> list[str]:
    """Feature columns with at least one value among the training rows."""
    counts = train.agg(*[F.count(quoted(c)).alias(c) for c in cols]).first()
    return [c for c in cols if counts[c] > 0]


def quoted(name: str) -> str:
    """A column name as SQL text; names come from community names and can hold any character."""
    return "`" + name.replace("`", "``") + "`"


def fit_regressor(train: DataFrame, cols: list[str], label: str = "approving", **overrides) -> PipelineModel:
    """Fit boosted trees on every row of ``train``, rows with missing features included.

    A missing value becomes its column's mean over the training rows and is marked in a flag of
    its own; columns without any value are left out, and if all are, the mean label is predicted.
    All of this is part of the fitted pipeline, so a saved model takes raw feature rows.
    ``train`` needs a label in every row.
    """
    usable = usable_columns(train, cols)
    values = [f"value_{i}" for i in range(len(usable))]
    flags = [f"missing_{i}" for i in range(len(usable))]
    imputed = [f"imputed_{i}" for i in range(len(usable))]
    numbers = ["0D AS no_value"] + [
        f"CAST({quoted(c)} AS DOUBLE) AS {v}, CAST({quoted(c)} IS NULL AS DOUBLE) AS {m}"
        for c, v, m in zip(usable, values, flags)]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(numbers)} FROM __THIS__"),
        *([Imputer(inputCols=values, outputCols=imputed, strategy="mean")] if usable else []),
        VectorAssembler(inputCols=imputed + flags or ["no_value"], outputCol="features"),
        gbt(label, **overrides),
    ]).fit(compact(train))


def regression_metrics(predictions: DataFrame, n_train: int | DataFrame, label: str = "approving",
                       prediction: str = "prediction") -> DataFrame:
    """n_train, n_test, MSE, MAE, RMSE and R-squared against the population variance of the labels."""
    err = F.col(prediction) - F.col(label)
    m = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(label)).alias("label_var"),
    )
    n_train_col = F.lit(n_train).cast("long") if isinstance(n_train, int) else F.lit(None).cast("long")
    return m.select(
        n_train_col.alias("n_train"), "n_test", "mse", "mae", F.sqrt("mse").alias("rmse"),
        F.when(F.col("label_var") > 0, F.lit(1.0) - F.col("mse") / F.col("label_var")).alias("r2"),
    )
