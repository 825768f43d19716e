"""Words and small expression helpers shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8


def words(text: Column) -> Column:
    """The words of a text in order; NULL text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body mentions it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(hashes: Column, size: int) -> Column:
    """One hash per run of ``size`` neighbouring elements; an empty array when there are fewer."""
    last = F.size(hashes) - F.lit(size - 1)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(size))))
