"""Lexicon sentiment scoring, evaluated inside the JVM.

Rule (lexicon-based, in the style of Taboada et al. 2011):

* lower-case the text, turn the curly apostrophe U+2019 into ', and take tokens as
  maximal runs of letters (any script) and apostrophes;
* every token with a polarity is a hit, valued polarity x the intensity of the token just
  before it (when that token intensifies) x -0.5 when either of the two tokens before it
  negates, clamped to [-1, 1];
* the score is the mean of the hits; NULL, empty or hit-less text scores 0.

The lexicon is a small reference table. It is turned into a word set and one map literal
that travel with the plan (a broadcast whose size is checked first), and each text is
scored by one left-to-right fold over its tokens, so there is no shuffle, no Python and no
per-token row.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TOKEN_PATTERN = r"[\p{L}']+"
CURLY_APOSTROPHE = "\u2019"
NEGATION_FACTOR = -0.5
# Scores at or beyond +/- this band are positive / negative, the rest neutral.
CATEGORY_BAND = 0.05
# Largest lexicon shipped inside the plan; a larger one is scored by joining its table.
# Membership is a hashed IN list, but Spark looks a word up in a map literal by scanning
# its keys, so every hit costs a scan of the lexicon: fine for thousands of words, not more.
MAX_PLAN_LEXICON_WORDS = 20_000


@dataclass(frozen=True)
class Lexicon:
    """Scoring words: polarity, intensifier multipliers and negators."""

    polarity: dict[str, float] = field(default_factory=dict)
    intensity: dict[str, float] = field(default_factory=dict)
    negators: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_words: int = MAX_PLAN_LEXICON_WORDS) -> "Lexicon":
        """Load a lexicon table (word, polarity, intensity, is_negator) after checking its size."""
        rows = scoring_words(lexicon).limit(max_words + 1).collect()
        if len(rows) > max_words:
            raise ValueError(f"lexicon has more than the {max_words} scoring words that are shipped with the plan")
        return cls.from_rows(rows)

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        return cls(
            polarity={r.word: float(r.polarity) for r in rows if r.polarity is not None},
            intensity={r.word: float(r.intensity) for r in rows if r.intensity is not None},
            negators=frozenset(r.word for r in rows if r.is_negator),
        )


ATTRIBUTE_TYPE = "map<string,struct<p:double,k:double,n:boolean>>"


def scoring_words(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows that can affect a score: a polarity, an intensity or a negation."""
    return lexicon.filter(
        F.col("word").isNotNull()
        & (F.col("polarity").isNotNull() | F.col("intensity").isNotNull()
           | F.coalesce(F.col("is_negator"), F.lit(False)))
    ).select("word", "polarity", "intensity", "is_negator")


def load_scorer(lexicon: DataFrame, max_words: int = MAX_PLAN_LEXICON_WORDS) -> "Lexicon | DataFrame":
    """The lexicon to ship with the plan when it is small enough, else the table itself for join scoring.

    At most ``max_words + 1`` rows ever reach the driver.
    """
    useful = scoring_words(lexicon)
    rows = useful.limit(max_words + 1).collect()
    if len(rows) > max_words:
        return useful
    return Lexicon.from_rows(rows)


def add_score(df: DataFrame, text_col: str, scorer: "Lexicon | DataFrame", out: str = "polarity") -> DataFrame:
    """Add the lexicon score of ``text_col`` as ``out`` (double), by plan literal or by join."""
    if isinstance(scorer, Lexicon):
        return df.withColumn(out, lexicon_score(F.col(text_col), scorer))
    return score_by_join(df, text_col, scorer, out)


def score_by_join(df: DataFrame, text_col: str, lexicon: DataFrame, out: str = "polarity") -> DataFrame:
    """The lexicon rule for lexicons too large to travel with the plan.

    Each distinct non-empty text is scored once: its tokens are exploded with their
    positions and joined to the lexicon table (a shuffle join on the token; adaptive
    execution splits very frequent tokens), the previous tokens' intensity and negation come
    from a window over the text's own tokens, hits are averaged per text, and the scores are
    joined back to the rows. NULL, empty and hit-less texts score 0.
    """
    text = F.col(text_col)
    texts = df.select(text.alias("__text")).filter(F.length("__text") > 0).distinct()
    toks = texts.select("__text", F.posexplode(tokens(F.col("__text"))).alias("__pos", "__tok"))
    lex = scoring_words(lexicon).select(
        F.col("word").alias("__tok"), F.col("polarity").alias("__p"), F.col("intensity").alias("__k"),
        F.coalesce(F.col("is_negator"), F.lit(False)).alias("__n"))
    w = Window.partitionBy("__text").orderBy("__pos")
    attrs = toks.join(lex, "__tok", "left").select(
        "__text", "__p",
        F.coalesce(F.lag("__k", 1).over(w), F.lit(1.0)).alias("__k1"),
        (F.coalesce(F.lag("__n", 1).over(w), F.lit(False))
         | F.coalesce(F.lag("__n", 2).over(w), F.lit(False))).alias("__neg"))
    hit = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("__p") * F.col("__k1")
                                           * F.when(F.col("__neg"), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))))
    scores = attrs.filter(F.col("__p").isNotNull()).groupBy("__text").agg(F.avg(hit).alias("__score"))
    joined = df.join(scores, text == F.col("__text"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__score"), F.lit(0.0))).drop("__text", "__score")


def _attribute_map(lexicon: Lexicon) -> Column:
    """word -> (polarity, intensity, negates) as one constant map.

    The map is written as one JSON text and parsed by ``from_json``; the optimizer folds it
    into a single map literal, which keeps the plan small however large the lexicon.
    """
    words = sorted(set(lexicon.polarity) | set(lexicon.intensity) | set(lexicon.negators))
    payload = {w: {"p": lexicon.polarity.get(w), "k": lexicon.intensity.get(w), "n": w in lexicon.negators}
               for w in words}
    return F.from_json(F.lit(json.dumps(payload)), ATTRIBUTE_TYPE)


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text; NULL text gives an empty array."""
    norm = F.translate(F.lower(F.coalesce(text, F.lit(""))), CURLY_APOSTROPHE, "'")
    return F.regexp_extract_all(norm, F.lit(TOKEN_PATTERN), F.lit(0))


def lexicon_score(text: Column, lexicon: Lexicon) -> Column:
    """Mean clamped hit value of a text as a double; 0.0 when there is no hit.

    One left-to-right fold over the tokens. Each token is first tested against the word
    set (a hashed IN list), and only lexicon words are looked up; the previous token's
    intensity and the two previous tokens' negation travel in the accumulator, so every
    token costs one hash probe.
    """
    attributes = _attribute_map(lexicon)
    words = sorted(set(lexicon.polarity) | set(lexicon.intensity) | set(lexicon.negators))

    def step(acc: Column, tok: Column) -> Column:
        known = tok.isin(words) if words else F.lit(False)
        attr = F.when(known, F.try_element_at(attributes, tok))
        p = attr["p"]
        factor = F.when(acc["n1"] | acc["n2"], F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        hit = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), p * acc["k1"] * factor))
        scored = p.isNotNull()
        return F.struct(
            F.coalesce(attr["k"], F.lit(1.0)).alias("k1"),
            F.coalesce(attr["n"], F.lit(False)).alias("n1"),
            acc["n1"].alias("n2"),
            (acc["total"] + F.when(scored, hit).otherwise(F.lit(0.0))).alias("total"),
            (acc["hits"] + F.when(scored, F.lit(1)).otherwise(F.lit(0))).alias("hits"),
        )

    init = F.struct(F.lit(1.0).alias("k1"), F.lit(False).alias("n1"), F.lit(False).alias("n2"),
                    F.lit(0.0).alias("total"), F.lit(0).alias("hits"))
    return F.aggregate(
        tokens(text), init, step,
        lambda acc: F.when(acc["hits"] > 0, acc["total"] / acc["hits"]).otherwise(F.lit(0.0)),
    )


def sentiment_category(sentiment: Column) -> Column:
    """'positive' at >= 0.05, 'negative' at <= -0.05, else 'neutral' (the value widened to double)."""
    d = sentiment.cast("double")
    return (F.when(d >= CATEGORY_BAND, F.lit("positive"))
            .when(d <= -CATEGORY_BAND, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def python_lexicon_scorer(lexicon: Lexicon):
    """The same rule as a plain Python function of one text, for use as a custom scorer."""
    token_re = regex.compile(TOKEN_PATTERN)

    def score(text: str | None) -> float:
        if not text:
            return 0.0
        toks = token_re.findall(text.lower().replace(CURLY_APOSTROPHE, "'"))
        hits = []
        for i, tok in enumerate(toks):
            p = lexicon.polarity.get(tok)
            if p is None:
                continue
            prev1 = toks[i - 1] if i >= 1 else None
            prev2 = toks[i - 2] if i >= 2 else None
            v = p * lexicon.intensity.get(prev1, 1.0)
            if prev1 in lexicon.negators or prev2 in lexicon.negators:
                v *= NEGATION_FACTOR
            hits.append(max(-1.0, min(1.0, v)))
        return sum(hits) / len(hits) if hits else 0.0

    return score


def batch_scorer_udf(scorer):
    """Wrap a per-text scorer as an Arrow-batched pandas UDF returning 32-bit floats.

    NULL or empty text, and any text the scorer fails on, score 0.0. The helpers of this
    module travel with the function, so executors need not have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    @pandas_udf("float")
    def score_batch(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            if t is None or t == "":
                out.append(0.0)
                continue
            try:
                out.append(float(scorer(t)))
            except Exception:
                out.append(0.0)
        return pd.Series(out, dtype="float32")

    return score_batch
