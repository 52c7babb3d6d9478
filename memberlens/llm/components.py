"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each end of ``links`` (a, b): columns id and component.

    Links point from larger to smaller ids and are moved in turn to the smallest
    neighbour, first from all larger ones and then from the smaller ones, until every id
    hangs on the smallest of its component.  The number of rounds grows with the logarithm
    of the longest path; links that already point to the smallest id take one.  Each round
    is cut off with a checkpoint, so a lost executor costs no more than one round.  Links
    with a null end and loops are left out.
    """
    checkpoint_root(links.sparkSession)
    down = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct().checkpoint())
    lowest, state, now = F.min("b").over(Window.partitionBy("a")), None, _state(down)
    while now != state:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.withColumn("low", F.least("a", lowest)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The link to the lowest neighbour stays, the others go on from there.
        down = (larger.withColumn("low", lowest).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                        F.col("low").alias("b")).distinct().checkpoint())
        state, now = now, _state(down)
    roots = down.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return down.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
