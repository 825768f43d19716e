"""Whole-table helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping repeated rows; a column missing from one side is NULL."""
    if not dfs:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
