"""Aggregation building blocks.

``distinct_flag_counts`` computes several exact ``count(distinct key)`` values, each under
its own condition, in two aggregation steps instead of one ``Expand`` per condition:
first one row per (group, key) holding a 0/1 flag per condition (partial aggregation
collapses a hot key on the map side before the shuffle), then a sum of the flags per
group.  Groups keep every row of the input, so no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_flag_counts(df: DataFrame, group_cols: Sequence[str], key: str,
                         conditions: Mapping[str, Column]) -> DataFrame:
    """Per group, the number of distinct non-null ``key`` values meeting each condition.

    With no group columns the result has exactly one row, with zeros on empty input.
    A null condition counts as false.
    """
    names = list(conditions)
    flags = [F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(f"_flag{i}")
             for i, cond in enumerate(conditions.values())]
    per_key = (df.where(F.col(key).isNotNull())
               .groupBy(*group_cols, key)
               .agg(*flags))
    sums = [F.coalesce(F.sum(f"_flag{i}"), F.lit(0)).cast("bigint").alias(name)
            for i, name in enumerate(names)]
    if group_cols:
        return per_key.groupBy(*group_cols).agg(*sums)
    return per_key.agg(*sums)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames of the same columns by name."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
