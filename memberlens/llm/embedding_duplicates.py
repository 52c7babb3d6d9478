"""Near-duplicate embeddings: all pairs of high cosine within a label, by cover trees.

Unit vectors are at a small distance exactly if their cosine is high.  A cover tree holds
nested levels of centres whose radii halve from level to level.  Two trees are traversed
together: a pair of nodes is dropped once the distance of the centres exceeds the radii
and the threshold together, and what is left at the last level is compared exactly.
Vectors of a label are dealt into blocks; every pair of blocks is one group of work, so
no label has to fit into one task.  Equal vectors count as one with a number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import map_batches, map_groups
from memberlens.llm.components import connected_components
from memberlens.session import work_dir

MIN_COSINE = 0.98
#: Vectors in a block.
BLOCK = 2000
#: Levels below the root, whose radius is 2: the last radius is 1/16.
LEVELS = 5


def unit_vector(values: list[float | None] | None) -> np.ndarray | None:
    """The vector at length one; none if it is null, empty, zero or has a null or non-finite part."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return vector / np.sqrt(vector @ vector)


class CoverTree:
    """Nested centres of unit vectors.

    ``centres[k]`` are positions of vectors, ``parents[k]`` the place of each one's parent
    in the level above, ``radii[k]`` how far a centre's descendants may be from it.  The
    last level holds every vector.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centres, self.parents = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
        owner = np.zeros(len(vectors), dtype=np.int64)
        radius, self.radii = 2.0, [2.0]
        for _ in range(LEVELS):
            radius /= 2
            centres, parents = [], []
            place = np.empty(len(vectors), dtype=np.int64)
            order = np.argsort(owner, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
                parent = owner[members[0]]
                while len(members):  # the first vector without a centre becomes one
                    near = vectors[members] @ vectors[members[0]] >= 1 - radius * radius / 2
                    near[0] = True
                    place[members[near]] = len(centres)
                    centres.append(members[0])
                    parents.append(parent)
                    members = members[~near]
            self.centres.append(np.array(centres))
            self.parents.append(np.array(parents))
            self.radii.append(radius)
            owner = place
        self.centres.append(np.arange(len(vectors)))
        self.parents.append(owner)
        self.radii.append(0.0)


def near_pairs(left: CoverTree, right: CoverTree, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Which vectors of two trees have at least the given cosine, as a matrix of booleans.

    A node's descendants lie within the sum of its own and all lower radii, which is less
    than twice its own.
    """
    reach = np.sqrt(2 - 2 * min_cosine)
    open_pairs = np.ones((1, 1), dtype=bool)
    for level in range(1, len(left.centres)):
        open_pairs = open_pairs[left.parents[level]][:, right.parents[level]]
        if not open_pairs.any():
            return np.zeros((len(left.vectors), len(right.vectors)), dtype=bool)
        cosine = left.vectors[left.centres[level]] @ right.vectors[right.centres[level]].T
        if level == len(left.centres) - 1:
            return open_pairs & (cosine >= min_cosine)
        bound = min(2.0, reach + 2 * left.radii[level] + 2 * right.radii[level])
        open_pairs &= cosine >= 1 - bound * bound / 2 - 1e-9
    raise AssertionError("a tree has at least two levels")


def _smallest_reachable(pairs: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that it hangs together with."""
    rows, columns = np.nonzero(pairs)
    lowest = np.arange(len(pairs))
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, rows, lowest[columns])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def group_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding, label), one row for each.

    Returns vec_id, n_links (other vectors of cosine ``min_cosine`` or more with the same
    label), component_id (the smallest vec_id reachable) and kept.  A vector that is null,
    zero or has a null or non-finite part, and one without a label, is linked with none;
    vectors of different length aren't compared.  A row without vec_id counts as a link of
    others, and its own component is null if no other row is in it.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "embedding-duplicates")

    def rows(columns: list[list]) -> Iterator[tuple]:
        for name, values, label in zip(*columns, strict=True):
            unit = unit_vector(values) if label is not None else None
            data = None if unit is None else unit.tobytes()
            yield name, label, data, None if data is None else hashlib.blake2b(data, digest_size=16).digest()

    found = map_batches(vectors.select("vec_id", "embedding", F.col("label").cast("string")), rows,
                        "vec_id long, label string, unit binary, digest binary", size=5000)
    found.write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    first = (units.where("unit is not null").groupBy("label", "digest")
             .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit"))
             .withColumn("id", F.coalesce("id", -F.abs(F.xxhash64("label", "digest")))))

    # Every block meets itself and each other one of its label.
    kind = [F.col("label"), F.length("unit").alias("width")]
    blocks = first.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (first.select("*", kind[1]).join(blocks, ["label", "width"])
              .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "width", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                      "block", "id", "copies", "unit"))

    def compare(columns: list[list]) -> Iterator[tuple]:
        block, ids, copies = (np.array(column, dtype=np.int64) for column in columns[:3])
        data = np.frombuffer(b"".join(columns[3]), dtype=np.float64).reshape(len(ids), -1)
        low, high = block == block.min(), block == block.max()
        if low.all():
            tree = CoverTree(data)
            pairs = near_pairs(tree, tree, min_cosine)
            np.fill_diagonal(pairs, False)
            links = pairs @ copies + copies - 1
        else:
            pairs = np.zeros((len(ids), len(ids)), dtype=bool)
            pairs[np.ix_(low, high)] = near_pairs(CoverTree(data[low]), CoverTree(data[high]), min_cosine)
            pairs |= pairs.T
            links = pairs @ copies
        return zip(ids.tolist(), links.tolist(), ids[_smallest_reachable(pairs)].tolist(), strict=True)

    map_groups(placed, 4, compare, "id long, links long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("n_links")).join(groups, "id", "left")
    # A representative without vec_id has a negative stand-in, so the smallest real one is looked up.
    owner = (first.select("label", "digest", "id").join(totals, "id")
             .select("label", "digest", "n_links", F.coalesce("component", "id").alias("group")))
    linked = units.where("unit is not null").select("vec_id", "label", "digest").join(owner, ["label", "digest"])
    names = linked.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    alone = units.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.join(names, "group").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return group_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
