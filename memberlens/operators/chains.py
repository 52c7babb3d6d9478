"""Following replacement chains: each order may point at the order it replaces.

``chain_roots`` walks every chain to its first order with pointer doubling: each round
joins the table of current jumps with itself, so a node's jump length doubles and a
chain of length L is resolved in about log2(L) rounds, each one distributed join.  Nodes
with several outgoing edges, and walks that run into a cycle, get a null root and depth.
Each round's table is checkpointed into the shared checkpoint folder so the lineage of
the loop stays short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def chain_roots(edges: DataFrame) -> DataFrame:
    """Per source node ``src`` of ``edges(src, dst)``: ``root`` and ``depth``.

    ``root`` is the node reached by following edges until a node with no outgoing edge;
    ``depth`` the number of edges followed.  Both are null when the walk is ambiguous
    (a node on it has several distinct targets) or never ends (a cycle).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    per_src = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
               .groupBy("src")
               .agg(F.countDistinct("dst").alias("n_dst"), F.min("dst").alias("dst")))
    state = per_src.select(
        "src",
        F.when(F.col("n_dst") == 1, F.col("dst")).alias("to"),
        F.lit(1).cast("long").alias("depth"),
        (F.col("n_dst") > 1).alias("bad"),
        F.lit(False).alias("done"),
    ).checkpoint()
    n_nodes = state.count()
    while True:
        nxt = state.select(F.col("src").alias("n_src"), F.col("to").alias("n_to"),
                           F.col("depth").alias("n_depth"), F.col("bad").alias("n_bad"))
        joined = state.join(nxt, F.col("to") == F.col("n_src"), "left")
        found = F.col("n_src").isNotNull()
        active = ~F.col("done") & ~F.col("bad")
        bad = F.col("bad") | (active & found & (F.col("n_bad") | (F.col("depth") > n_nodes)))
        state = joined.select(
            "src",
            F.when(active & found, F.col("n_to")).otherwise(F.col("to")).alias("to"),
            F.when(active & found, F.col("depth") + F.col("n_depth"))
            .otherwise(F.col("depth")).alias("depth"),
            bad.alias("bad"),
            (F.col("done") | (active & ~found)).alias("done"),
        ).checkpoint()
        if state.where(~F.col("done") & ~F.col("bad")).limit(1).count() == 0:
            break
    return state.select(
        "src",
        F.when(F.col("done") & ~F.col("bad"), F.col("to")).alias("root"),
        F.when(F.col("done") & ~F.col("bad"), F.col("depth")).cast("int").alias("depth"))
