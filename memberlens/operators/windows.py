"""Distinct counts over overlapping windows without copying a row into each window.

The windows a row falls in are bits of one number.  All rows of a key are folded with a
bitwise OR, on the map side first, so a key takes one row however many rows and windows
it has; a window's distinct count is the number of keys with its bit set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_before_bits(day: Column, mondays: Sequence[date], days_before: int) -> Column:
    """Bit i is set if ``day`` is one of the ``days_before`` days before ``mondays[i]``."""
    bits = F.lit(0)
    for i, monday in enumerate(mondays):
        bits = bits + F.when(F.datediff(F.lit(monday), day).between(1, days_before), 1 << i).otherwise(0)
    return bits


def distinct_window_counts(df: DataFrame, group: Sequence[str], counts: Mapping[str, tuple[Column, Column]],
                           windows: int) -> DataFrame:
    """For each group and window (a number from 0), how many distinct keys have a row in it.

    ``counts`` gives, for each column of the result, its key and the bits of the windows that a
    row counts in.  Null keys don't count.  Groups and windows without any key have no row.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("_count"), key.cast("string").alias("_key"), bits.alias("_bits"))
                        for i, (key, bits) in enumerate(counts.values())])
    per_key = (df.select(*group, F.inline(entries)).where("_key is not null and _bits <> 0")
               .groupBy(*group, "_count", "_key").agg(F.bit_or("_bits").alias("_bits")))
    in_window = [F.sum(F.getbit("_bits", F.lit(i)).cast("long")).alias(f"_w{i}") for i in range(windows)]
    per_group = per_key.groupBy(*group, "_count").agg(*in_window)
    rows = per_group.select(*group, "_count", F.posexplode(F.array(*[f"_w{i}" for i in range(windows)])).alias("window", "_n"))
    columns = [F.coalesce(F.max(F.when(F.col("_count") == i, F.col("_n"))), F.lit(0)).alias(name)
               for i, name in enumerate(counts)]
    return rows.where("_n > 0").groupBy(*group, "window").agg(*columns)
