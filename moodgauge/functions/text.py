"""Small string helpers of the collector's data rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin prefixed to the relative permalinks stored by the collector.
DEFAULT_ORIGIN = "https://www.forum.example.org"


def absolute_permalink(path: Column, origin: str = DEFAULT_ORIGIN) -> Column:
    """A site-relative path prefixed with the site's origin."""
    return F.concat(F.lit(origin), path)


def is_root(parent_id: Column) -> Column:
    """True when the parent is the post itself (prefix ``t3_``; the underscore is literal)."""
    return parent_id.startswith("t3_")


def excerpt(text: Column, n: int = 100) -> Column:
    """The first ``n`` characters followed by '...', always added; NULL text gives '...'."""
    return F.concat(F.coalesce(F.substring(text, 1, n), F.lit("")), F.lit("..."))
