"""Near-duplicate documents by a chosen-path join of their sets of word shingles.

In each of several independent trees a document follows a few paths; every step branches
on the document's minwise token under one more hash function, so two documents share a
step with a chance equal to their similarity.  Nodes that few documents reach are
compared exhaustively on full sets, larger ones in blocks that share one document and
then branch further.  Documents of nodes still large at the last step are joined on their
rarest shingles, of which similar sets always share one; so many documents built on one
template don't meet unless they are alike otherwise.  Documents already known to hang
together need no more comparing, so a large group of near copies is worked off once.
Exact copies count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.batches import documents, map_batches, map_groups, mix, word_hashes
from memberlens.llm.components import connected_components
from memberlens.session import work_dir

#: Words in a shingle and the least similarity of a link, in percent.
SHINGLE, SIMILAR = 5, 75
#: Two documents of similarity 0.75 miss each other in a tree with a chance of
#: 0.25 ** BRANCHES, so in all trees with one of 4 in a million; 6 where all nodes down to
#: the last level are large.
TREES, BRANCHES, LEVELS = 3, 3, 3
#: A node with more documents is compared in blocks of this size and branches further.
NODE_DOCUMENTS = 1000
#: Bits of a shingle that name its bucket in the table of how common shingles are.
BUCKET_BITS = 18

_TOKENS = TREES * BRANCHES * LEVELS
_ODD = mix(np.arange(1, _TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of all words as one if they are too few."""
    words = word_hashes(text or "")
    if len(words) < SHINGLE:
        words = words[:0] if not len(words) else mix(np.array([sum(
            int(word) * 3 ** k for k, word in enumerate(words.tolist())) + len(words) & (1 << 64) - 1], dtype=np.uint64))
        return words
    end = len(words) - SHINGLE + 1
    total = np.zeros(end, dtype=np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + end]
    return np.unique(mix(total))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each hash function."""
    found = np.full(_TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        spread = part[None, :] * _ODD[:, None]
        spread ^= spread >> np.uint64(32)
        found = np.minimum(found, (spread * np.uint64(0x9E3779B97F4A7C15)).min(1))
    return found


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all sets that hang together by similar pairs, one less than sets.

    Goes from set to set; each is held against all that nothing has reached yet, by
    counting how often those occur in the postings of its shingles.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    names, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    free = np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first], queue = False, [first]
        while queue and free.any():
            at = queue.pop()
            keep = free[owner]
            if 2 * keep.sum() < len(keep):  # forget the postings of sets that are reached
                shingle, owner = shingle[keep], owner[keep]
            low = np.searchsorted(shingle, own[at])
            count = np.searchsorted(shingle, own[at], side="right") - low
            hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[hits], minlength=len(sets))
            union = sizes + sizes[at] - shared
            for other in np.flatnonzero(free & (100 * shared >= SIMILAR * union) & (shared > 0)).tolist():
                yield at, other
                free[other] = False
                queue.append(other)


def _features(docs: DataFrame) -> DataFrame:
    """n_shingles, a digest of the set and its minwise tokens for every row."""
    def rows(columns: list[list]) -> Iterator[tuple]:
        for name, text in zip(*columns, strict=True):
            shingles = shingle_set(text)
            yield (name, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                   minwise_tokens(shingles).astype(np.int64).tolist())

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, n_shingles long, digest binary, tokens array<long>")


def _children(rows: DataFrame) -> DataFrame:
    """The nodes one level down: a row for each of a document's next branches."""
    def branch(k: int) -> Column:
        place = (F.col("tree") * LEVELS + F.col("level")) * BRANCHES + k
        return F.xxhash64("node", F.lit(k), F.element_at("tokens", (place + 1).cast("int")))

    return (rows.withColumn("node", F.explode(F.array(*(branch(k) for k in range(BRANCHES)))))
            .withColumn("level", F.col("level") + 1))


def _open_nodes(rows: DataFrame) -> DataFrame:
    """Rows of the nodes that hold documents not yet known to hang together.

    Of nodes with the same documents one is enough.
    """
    nodes = (rows.groupBy("node").agg(
        F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("members"),
        F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").dropDuplicates(["size", "members"]).select("node", "size", "first"))
    return rows.join(nodes, "node")


def _compare(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) within nodes; the blocks of a large node share its first document."""
    blocks = F.ceil(F.col("size") / NODE_DOCUMENTS).cast("long")
    block = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), blocks)))

    def links(columns: list[list]) -> Iterator[tuple]:
        ids, sets = columns[0], [shingle_set(text) for text in columns[1]]
        return ((ids[a], ids[b]) for a, b in linked(sets))

    placed = rows.select("node", "id", F.explode(block).alias("block")).join(texts, "id")
    return map_groups(placed.select("node", "block", "id", "text"), 2, links, "a long, b long")


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` fall in each bucket, a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _bucket(shingle_set(text.as_py())), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rarest(texts: DataFrame) -> DataFrame:
    """id, size of the set and its rarest shingles, ``keys``, of each of ``texts`` (id, text).

    All sets are put in the same order, shingles of rare buckets first.  Of two similar
    sets the larger has at most a quarter of its shingles to itself, so the first one that
    they share is among the first quarter of each, or the one after.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_bucket_counts(texts))

    def rows(columns: list[list]) -> Iterator[tuple]:
        for name, text in zip(*columns, strict=True):
            shingles = shingle_set(text)
            size = len(shingles)
            order = np.lexsort((shingles, counts.value[_bucket(shingles)]))[:size * (100 - SIMILAR) // 100 + 1]
            yield name, size, shingles[order].astype(np.int64).tolist()

    return map_batches(texts.select("id", "text"), rows, "id long, size long, keys array<long>")


def _one_by_one(rarest: DataFrame) -> DataFrame:
    """A row with key and place (from 0) for each of the ``keys``."""
    return rarest.select("*", F.posexplode("keys").alias("place", "key")).drop("keys")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """id, size of the set, key and place (from 0) of the rarest shingles of ``texts`` (id, text)."""
    return _one_by_one(_rarest(texts)).select("id", "size", "key", "place")


def _with_label(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with the smallest id known to hang together with theirs as ``label``."""
    if groups is None:
        return rows.withColumn("label", F.col("id"))
    return rows.join(groups, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")


def _with_groups(links: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``links`` (a, b) and one from each member of ``groups`` to its smallest id."""
    return links if groups is None else links.unionByName(
        groups.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b")))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    def rows(columns: list[list]) -> Iterator[tuple]:
        for a, b, x, y in zip(*columns, strict=True):
            x, y = shingle_set(x), shingle_set(y)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * shared >= SIMILAR * (len(x) + len(y) - shared):
                yield a, b

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"))
    return map_batches(both.select("a", "b", "x", "y"), rows, "a long, b long")


def link_by_rare_shingles(texts: DataFrame, groups: DataFrame | None, folder: str) -> DataFrame:
    """Links (a, b) that connect all similar ``texts`` (id, text) not yet in one of ``groups``.

    Of the documents with a rare shingle, most often many hang together already.  First all
    others are held against one of those; then what is still apart is compared pair by pair.
    """
    spark = texts.sparkSession
    _rarest(texts).write.parquet(f"{folder}/rare")
    rare, links = spark.read.parquet(f"{folder}/rare"), None
    for name in ("one", "all"):
        rows = _one_by_one(_with_label(rare, groups))
        keys = (rows.groupBy("key", "label").agg(F.count("*").alias("n"), F.min("id").alias("lead"))
                .groupBy("key").agg(F.max(F.struct("n", "label", "lead")).alias("top"), F.count("*").alias("labels"))
                .where("labels > 1").select("key", "top.label", "top.lead").withColumnRenamed("label", "top"))
        rows = rows.join(keys, "key")
        others = rows.where("id = lead") if name == "one" else rows
        others = others.select("key", *(F.col(column).alias(f"{column}_b") for column in ("id", "size", "place", "label")))
        # What two sets can share from their first common shingle on must be enough.
        rest = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
        (rows.where("label <> top").join(others, "key")
         .where((F.col("label") != F.col("label_b")) & ((100 + SIMILAR) * rest >= SIMILAR * (F.col("size") + F.col("size_b"))))
         .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()
         .write.parquet(f"{folder}/{name}/pairs"))
        _similar(spark.read.parquet(f"{folder}/{name}/pairs"), texts).write.parquet(f"{folder}/{name}/links")
        found = spark.read.parquet(f"{folder}/{name}/links")
        links = found if links is None else links.unionByName(found)
        if name == "one" and not found.isEmpty():
            groups = connected_components(_with_groups(found, groups))
    return links


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether it is that document).  Null and empty texts, and texts of white space, have
    no shingles and stay alone.  A row without doc_id joins no group and is kept, with a
    null component.  Rows that repeat a doc_id are one document with several texts.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    _features(docs).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    filled = features.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.any_value("tokens").alias("tokens"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    # Texts of all documents that meet another in some tree.
    trees = first.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
                         F.lit(0).alias("level")).withColumn("node", F.col("tree").cast("long"))
    starts = _children(trees)
    meeting = starts.join(starts.groupBy("node").agg(F.min("id").alias("x"), F.max("id").alias("y"))
                          .where("x < y").select("node"), "node").select("id").distinct()
    docs.select(F.col("doc_id").alias("id"), "text").join(meeting, "id").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    met = first.join(texts.select("id").distinct(), "id")

    groups, left, crowded = None, None, None
    for step in range(LEVELS + 1):
        # The first tree finds nearly all groups; the others, started together, have few documents left.
        trees = [range(1), range(1, TREES)][step] if step < 2 else []
        rows = met.select("id", "tokens", F.explode(F.array(*map(F.lit, trees))).alias("tree")).withColumn("level", F.lit(0)) \
            .withColumn("node", F.col("tree").cast("long")) if trees else None
        if left is not None:  # large nodes of the step before branch further
            rows = left if rows is None else rows.unionByName(left)
        if rows is None:
            break
        path = f"{folder}/step{step}"
        _open_nodes(_children(_with_label(rows, groups))).write.parquet(f"{path}/nodes")
        nodes = spark.read.parquet(f"{path}/nodes")
        _compare(nodes, texts).write.parquet(f"{path}/links")
        found = spark.read.parquet(f"{path}/links")
        if not found.isEmpty():
            groups = connected_components(_with_groups(found, groups))
        large = nodes.where(F.col("size") > NODE_DOCUMENTS)
        last = large.where(F.col("level") == LEVELS).select("node", "id")
        crowded = last if crowded is None else crowded.unionByName(last)
        left = large.where(F.col("level") < LEVELS).select("id", "tokens", "tree", "level", "node")
        if left.isEmpty():
            left = None

    # Large nodes that branch no further, if documents of theirs are still apart.
    crowded = _with_label(crowded, groups)
    apart = crowded.groupBy("node").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    texts.join(crowded.join(apart, "node").select("id").distinct(), "id").write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    if not crowded.isEmpty():
        found = link_by_rare_shingles(crowded, groups, folder)
        if not found.isEmpty():
            groups = connected_components(_with_groups(found, groups))

    owner = first.select("digest", "id")
    owner = owner.withColumn("component", F.col("id")) if groups is None else \
        owner.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    alone = features.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = filled.join(owner.select("digest", "component"), "digest").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat another; all columns stay."""
    dropped = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, folder))
