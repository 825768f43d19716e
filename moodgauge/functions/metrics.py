"""Arithmetic of the weekly sentiment measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sentiment(post_sent: Column, post_score: Column,
                       comment_sent: Column, comment_score: Column) -> Column:
    """Score-weighted mean of the two sides; 0 when the weights sum to 0."""
    num = post_sent * post_score + comment_sent * comment_score
    return F.coalesce(F.try_divide(num, post_score + comment_score), F.lit(0.0))


def sentiment_index(post_sent: Column, comment_sent: Column) -> Column:
    """Mean of the post and comment sentiment."""
    return (post_sent + comment_sent) / 2


def approval_diff(index: Column, approving: Column) -> Column:
    """Sentiment index minus approval as a fraction."""
    return index - approving / 100


def percent_scale(x: Column) -> Column:
    """A fraction as a percentage."""
    return x * 100
