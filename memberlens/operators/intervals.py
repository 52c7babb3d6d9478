"""Merging date ranges into continuous spells (gaps and islands).

A range [start, end] covers the days start .. end; two ranges of one key join a spell
when they overlap or touch (the next starts at most one day after the latest end seen),
transitively.  Each range becomes two day events, +1 on ``start`` and -1 on ``end + 1``;
the events are summed per (key, day) before any ordering, so the map-side partial
aggregate folds any number of ranges into at most one row per distinct day.  A running
sum of the events per key is the number of ranges covering each day: a spell opens on a
day where that count rises from zero and closes on the day it falls back to zero.  The
ordered window per key therefore sees one row per event day, not one per range, and a
key holding a large share of all ranges costs no more than its number of distinct days.

``one_sided_ranges`` compares two sets of ranges by the same sweep, with one running count
for each set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_date_ranges(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Spells per ``key``: ``spell_start``, ``spell_end``, ``subscriptions`` merged, ``days``.

    Ranges overlapping or touching (next start <= latest end + 1 day) join one spell,
    transitively.  Ranges with a null bound or ending before they start are ignored;
    every other range counts in ``subscriptions``, repeated rows included.
    """
    valid = ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull()
                         & (F.col(end) >= F.col(start)))
    events = valid.select(key, F.inline(F.array(
        F.struct(F.col(start).alias("_day"), F.lit(1).alias("_delta"),
                 F.lit(1).alias("_starts")),
        F.struct(F.date_add(F.col(end), 1).alias("_day"), F.lit(-1).alias("_delta"),
                 F.lit(0).alias("_starts")))))
    per_day = events.groupBy(key, "_day").agg(F.sum("_delta").alias("_delta"),
                                              F.sum("_starts").alias("_starts"))
    by_day = Window.partitionBy(key).orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    covered_before = F.coalesce(F.sum("_delta").over(before), F.lit(0))
    opens = F.when(covered_before == 0, 1).otherwise(0)
    numbered = (per_day.withColumn("_opens", opens)
                .withColumn("_spell", F.sum("_opens").over(upto)))
    # The last event day of a spell is the day after its last covered day.
    return (numbered.groupBy(key, "_spell")
            .agg(F.min("_day").alias("spell_start"),
                 F.date_sub(F.max("_day"), 1).alias("spell_end"),
                 F.sum("_starts").cast("bigint").alias("subscriptions"))
            .select(key, "spell_start", "spell_end", "subscriptions",
                    (F.datediff("spell_end", "spell_start") + 1).alias("days")))


def one_sided_ranges(ranges: DataFrame, keys: list[str], side: str, start: str, end: str) -> DataFrame:
    """Longest runs of days that only one of two sets of ranges covers, per ``keys``.

    ``side`` is true for ranges of the first set and false for those of the second.  Returns
    the keys, ``first`` (whether the first set covers the run), ``from_date`` and ``to_date``.
    Ranges may overlap, repeat and touch; those with a null bound or ending before they start
    are ignored.  Ends that cancel out, as between a day and the next, go before the sweep.
    """
    valid = ranges.where(F.col(start) <= F.col(end))
    sign = F.when(F.col(side), F.struct(F.lit(1).alias("_a"), F.lit(0).alias("_b"))) \
        .otherwise(F.struct(F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    events = (valid.select(*keys, sign.alias("_s"), F.col(start).alias("_from"), F.date_add(F.col(end), 1).alias("_to"))
              .select(*keys, F.inline(F.array(
                  F.struct(F.col("_from").alias("_day"), F.col("_s._a").alias("_a"), F.col("_s._b").alias("_b")),
                  F.struct(F.col("_to").alias("_day"), (-F.col("_s._a")).alias("_a"), (-F.col("_s._b")).alias("_b"))))))
    per_day = (events.groupBy(*keys, "_day").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
               .where("_a <> 0 or _b <> 0"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    in_first, in_second = F.sum("_a").over(upto) > 0, F.sum("_b").over(upto) > 0
    states = per_day.select(*keys, "_day", F.when(in_first != in_second, in_first).alias("first"))
    # A run begins where the state changes and ends where it changes next.
    changes = (states.withColumn("_before", F.lag("first").over(by_day))
               .where(~F.col("first").eqNullSafe(F.col("_before"))))
    return (changes.withColumn("_next", F.lead("_day").over(by_day)).where(F.col("first").isNotNull())
            .select(*keys, "first", F.col("_day").alias("from_date"), F.date_sub("_next", 1).alias("to_date")))
