"""Topics of posts, learned from the words that posts share."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.operators.words import distinct_words
from moodgauge.sources.scratch import stored

# The commonest words become the columns of the model; this bounds its size whatever the number of posts.
VOCABULARY = 1 << 14
# Clustering starts with this many centres per topic, so that hardly a topic goes without one.
CENTRES_PER_TOPIC = 4
LEADING_WORDS = 20


def shared_words(posts: DataFrame, words: str = "words") -> list[str]:
    """The words that most posts use, at most ``VOCABULARY``, each in two posts or more."""
    counts = posts.select(F.explode(words).alias("word")).groupBy("word").count().filter("count > 1")
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()]


def merge_centres(centres: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Unite centres until ``k`` are left: (topic of each centre, centre of each topic).

    Each step unites the two whose union adds least to the squared distances of their posts (Ward's rule).
    Topics are numbered by their size, the largest first.
    """
    sums, sizes = centres * sizes[:, None], sizes.astype(float)
    groups = [[i] for i in range(len(centres))]
    while len(groups) > k:
        means = sums / np.maximum(sizes, 1)[:, None]
        norms = (means ** 2).sum(axis=1)
        apart = np.maximum(norms[:, None] + norms - 2 * means @ means.T, 0)
        cost = apart * sizes[:, None] * sizes / np.maximum(sizes[:, None] + sizes, 1)
        cost[np.tril_indices(len(groups))] = np.inf
        a, b = np.unravel_index(np.argmin(cost), cost.shape)
        sums[a] += sums[b]
        sizes[a] += sizes[b]
        groups[a] += groups.pop(b)
        sums, sizes = np.delete(sums, b, axis=0), np.delete(sizes, b)
    order = np.argsort(-sizes, kind="stable")
    topics = np.empty(len(centres), int)
    for topic, group in enumerate(order):
        topics[groups[group]] = topic
    return topics, (sums / np.maximum(sizes, 1)[:, None])[order]


def assign_topics(posts: DataFrame, text: str, k: int = 10, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(``posts`` with a ``topic`` from 0 to k - 1, each topic's leading words).

    Posts are compared by their words, rare ones weighing more. A text without letters has no topic;
    one whose words no other post uses goes to the topic with the most general words. Where posts
    share no word at all, they are one topic without leading words.
    """
    spark = posts.sparkSession
    has_letter = F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}")
    rows = stored(posts.withColumn("words", F.when(has_letter, distinct_words(F.col(text)))), "topic-texts")
    vocabulary = shared_words(rows)
    leading = "topic int, rank int, word string, weight double"
    if not vocabulary:
        return rows.withColumn("topic", F.when(F.col("words").isNotNull(), 0)).drop("words"), spark.createDataFrame([], leading)

    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="counts")
    counted.setBinary(True)
    weigh = Pipeline(stages=[counted, IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="features")])
    known = rows.filter("words is not null")
    vectors = stored(weigh.fit(known).transform(known).drop("counts", "weights", "words"), "topic-vectors")
    model = KMeans(k=max(CENTRES_PER_TOPIC * k, 2), seed=seed, maxIter=20).fit(vectors)
    centres = np.array(model.clusterCenters())
    topics, means = merge_centres(centres, np.array(model.summary.clusterSizes[:len(centres)]), k)

    words = [(topic, rank, vocabulary[i], float(mean[i])) for topic, mean in enumerate(means)
             for rank, i in enumerate(np.argsort(-mean, kind="stable")[:LEADING_WORDS], 1) if mean[i] > 0]
    topic = F.element_at(F.array(*[F.lit(int(t)) for t in topics]), F.col("prediction") + 1)
    placed = model.transform(vectors).withColumn("topic", topic).drop("features", "prediction")
    silent = rows.filter("words is null").drop("words").withColumn("topic", F.lit(None).cast("int"))
    return placed.unionByName(silent), spark.createDataFrame(words, leading)
