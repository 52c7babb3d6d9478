"""Counting keys against many days at once with a sweep over dates.

Cumulative daily metrics ("members reminded on or before yesterday", "trials in the
last 60 days") for a whole range of days are answered without joining keys to days:

1. each key contributes one event ``(metric, key_date)`` (e.g. its first or last date);
2. events are counted per (metric, date): one row per calendar date, however many keys;
3. those counts and one query row per (metric, day) are swept in date order within each
   metric; a running sum read at the query rows gives, for every day, the number of keys
   whose date compares to ``day + offset`` as asked.

The sweep runs over at most (distinct dates + days) rows per metric, so its size is
bounded by the calendar, not by the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sweep direction and tie order per comparison "key_date <op> day + offset": counts sort
# before a query row of the same date when equality counts, after it otherwise.
_ORDER = {
    ">=": (False, True),
    ">": (False, False),
    "<=": (True, True),
    "<": (True, False),
}


def day_grid(spark: SparkSession, first: date, last: date, metrics: Sequence[str]) -> DataFrame:
    """One row per (report_date, Metrics) of the range, built from the parameters."""
    n = (last - first).days + 1
    rows = [(first + timedelta(days=i), m) for i in range(n) for m in metrics]
    return spark.createDataFrame(rows, "report_date date, Metrics string")


def count_by_day(events: DataFrame, grid: DataFrame, op: str, offset: int) -> DataFrame:
    """Per (report_date, Metrics) of ``grid``: events of that metric whose ``key_date``
    satisfies ``key_date <op> report_date + offset``; 0 when none.

    ``events`` holds one row per counted key: ``Metrics``, ``key_date``.
    """
    ascending, counts_first = _ORDER[op]
    counts = (events.where(F.col("key_date").isNotNull())
              .groupBy("Metrics", F.col("key_date").alias("_t"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .select("Metrics", "_t", "_n", F.lit(None).cast("date").alias("report_date"),
                      F.lit(0 if counts_first else 1).alias("_tie")))
    queries = grid.select("Metrics", F.date_add(F.col("report_date"), offset).alias("_t"),
                          F.lit(0).cast("long").alias("_n"), "report_date",
                          F.lit(1 if counts_first else 0).alias("_tie"))
    order_t = F.col("_t").asc() if ascending else F.col("_t").desc()
    sweep = (Window.partitionBy("Metrics").orderBy(order_t, F.col("_tie").asc())
             .rowsBetween(Window.unboundedPreceding, 0))
    swept = counts.unionByName(queries).withColumn("_sum", F.sum("_n").over(sweep))
    return (swept.where(F.col("report_date").isNotNull())
            .select("report_date", "Metrics", F.col("_sum").cast("double").alias("num")))
