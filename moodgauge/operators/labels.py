"""Sentiment scoring measured against texts that a reader has labelled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.sentiment import TOKEN_PATTERN, Lexicon, add_score, sentiment_category

BANDS = ["negative", "neutral", "positive"]
# Words are hashed into this many columns; few words of a language share one.
WORD_COLUMNS = 1 << 18


def labelled_texts(labels: DataFrame) -> DataFrame:
    """Labelled rows with one of the three bands; a missing text is an empty one."""
    return labels.filter(F.col("band").isin(BANDS)).withColumn("text", F.coalesce("text", F.lit("")))


def lexicon_bands(texts: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Add the band the lexicon scorer gives each text, decided on the 32-bit score as for posts and comments."""
    scored = add_score(texts, "text", lexicon, "polarity")
    return scored.withColumn("lexicon_band", sentiment_category(F.col("polarity").cast("float"))).drop("polarity")


def lexicon_accuracy(labels: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Precision, recall and F1 of the lexicon scorer per kind of text and band."""
    rows = lexicon_bands(labelled_texts(labels), lexicon).select(
        "kind", F.col("band").alias("own"), "lexicon_band", F.explode(F.array(*map(F.lit, BANDS))).alias("band"))
    own, given = F.col("own") == F.col("band"), F.col("lexicon_band") == F.col("band")
    counts = rows.groupBy("kind", "band").agg(
        F.count_if(own).alias("labelled"), F.count_if(given).alias("predicted"), F.count_if(own & given).alias("correct"))
    return counts.withColumns({
        "precision": F.try_divide("correct", "predicted"),
        "recall": F.try_divide("correct", "labelled"),
        "f1": F.try_divide(2 * F.col("correct"), F.col("labelled") + F.col("predicted")),
    })


def fit_band_classifier(train: DataFrame) -> PipelineModel:
    """Learn a text's band from the words it holds.

    The fitted pipeline takes rows with a ``text`` and adds ``prediction``, the band's place in ``BANDS``.
    """
    place = F.array_position(F.array(*map(F.lit, BANDS)), F.col("band")) - 1
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_COLUMNS, binary=True),
        LogisticRegression(labelCol="band_index", family="multinomial", regParam=0.01, maxIter=50),
    ]).fit(train.withColumn("band_index", place))


def is_test_label() -> F.Column:
    """Labelled texts held out from learning: every fifth id."""
    return F.col("label_id") % 5 == 0


def classifier_comparison(labels: DataFrame, lexicon: Lexicon | DataFrame, model_dir: str) -> DataFrame:
    """Share of held-out texts given their own band by a learned classifier, by the lexicon and by the commonest band.

    The classifier sees only the other texts and is saved to ``model_dir``. Without training texts
    nothing is learned, and the shares that need them are NULL; without held-out texts all are.
    """
    rows = labelled_texts(labels)
    train, test = rows.filter(~is_test_label()), rows.filter(is_test_label())
    sizes = train.groupBy("band").count().orderBy(F.desc("count"), "band").collect()
    judged = lexicon_bands(test, lexicon).withColumns({
        "commonest": F.lit(sizes[0]["band"] if sizes else None).cast("string"), "learned": F.lit(None).cast("string")})
    if sizes:
        model = fit_band_classifier(train)
        model.write().overwrite().save(model_dir)
        judged = model.transform(judged).withColumn(
            "learned", F.element_at(F.array(*map(F.lit, BANDS)), F.col("prediction").cast("int") + 1))

    def right(band: str) -> F.Column:
        return F.avg((F.col(band) == F.col("band")).cast("double"))

    return judged.agg(
        F.lit(sum(r["count"] for r in sizes)).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        right("learned").alias("learned_accuracy"), right("lexicon_band").alias("lexicon_accuracy"),
        right("commonest").alias("majority_accuracy"))
