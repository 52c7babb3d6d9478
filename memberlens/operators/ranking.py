"""Numbering all rows of a table in order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows' places 1, 2, 3 ... by ``order`` in the column ``name``.

    Rows are dealt to tasks by ranges of the order and sorted within them; a row's place is its
    place in the task plus the sizes of the tasks before it.  Only those sizes meet in one task.
    """
    checkpoint_root(df.sparkSession)
    # The upper bits of this id are the number of the task, the lower 33 the place in it.
    dealt = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("_id", 33)
    before = F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy(task.alias("_task")).count().select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (dealt.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn(name, place)
            .select(*df.columns, name))
