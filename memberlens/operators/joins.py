"""A join with the null rule of ``NOT IN``.

``null_aware_anti_join`` keeps the rows ``key NOT IN (subquery)`` keeps, including the rule
that one null in the subquery empties the result, without Spark's null-aware anti-join
(which always broadcasts the subquery side).  It is a shuffled anti-join on the non-null
keys plus one scalar subquery (does the right side hold a null; is it empty), evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_aware_anti_join(left: DataFrame, right: DataFrame, left_key: str,
                         right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is NOT IN ``right.right_key`` (SQL semantics)."""
    keys = right.select(F.col(right_key).alias("_nk"))
    non_null = keys.where(F.col("_nk").isNotNull()).distinct()
    kept = left.join(non_null, F.col(left_key) == F.col("_nk"), "left_anti")
    summary = keys.agg(F.struct(
        F.coalesce(F.max(F.col("_nk").isNull().cast("int")), F.lit(0)).alias("has_null"),
        F.count(F.lit(1)).alias("n"),
    )).scalar()
    return kept.where((summary["has_null"] == 0)
                      & (F.col(left_key).isNotNull() | (summary["n"] == 0)))
