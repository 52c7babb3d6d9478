"""Loading order exports: schema-checked shard-range reads and the current-orders table.

The current-orders table keeps one row per order (``entity_id``), the row of the latest
export (greatest shard text) winning.  It is stored in blocks of order ids under
numbered versions; a merge rewrites only the blocks its rows fall in, records which
shards it holds, and commits by writing the version's block manifest last, so a merge
stopped halfway is simply redone.  Choosing the
winner by the greatest (shard, whole row) makes merges order-independent and idempotent:
merging shards one at a time in any order, all at once, or twice, gives the same table.  Only an
export written anew depends on order: it replaces the rows its shard gave before.
Rows without an ``entity_id`` go to a quarantine folder beside the versions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans.common import days, setup
from memberlens.session import work_dir
from memberlens.sources.fs import child_dirs, exists
from memberlens.sources.schemas import SCHEMAS
from memberlens.sources.tables import as_tables, check_every_file

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_order"].fields]


def order_shard_load(spark: SparkSession, source, from_shard: str | None = None,
                     to_shard: str | None = None, as_of: date | None = None) -> DataFrame:
    """Every order row whose shard lies in [from_shard, to_shard] (text order), unchanged.

    The schema of every file with such rows is checked before they are returned.  Defaults:
    the seven shards ending on the reporting day.
    """
    t, as_of = setup(spark, source, as_of)
    from_shard = from_shard or (as_of - days(6)).strftime("%y%m%d")
    to_shard = to_shard or as_of.strftime("%y%m%d")
    rows = t.shards("shop_order", from_shard, to_shard)
    check_every_file(rows, t.path("shop_order"), "shop_order")
    return rows.select(*ORDER_COLUMNS)


def latest_per_order(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null entity_id: the greatest (shard, whole row).

    ``within`` names extra grouping columns that are functions of the entity_id (such
    as its storage block), so input already partitioned by them is not shuffled again.
    """
    others = [c for c in rows.columns if c not in ("entity_id", "shard", *within)]
    best = F.max(F.struct("shard", *others)).alias("best")
    return (rows.where(F.col("entity_id").isNotNull())
            .groupBy(*within, "entity_id").agg(best)
            .select(*within, "entity_id", *[F.col(f"best.{c}").alias(c) for c in others],
                    F.col("best.shard").alias("shard"))
            .select(*rows.columns))


# Orders per storage block of the current-orders table: block = entity_id div BLOCK_IDS.
BLOCK_IDS = 1_000_000


class CurrentOrders:
    """The current-orders table under ``folder``, stored in blocks of order ids.

    Layout: ``data/v=<n>/block=<b>`` holds the rows of block ``b`` as written by merge
    ``n``; ``manifest/v=<n>`` lists, for version ``n``, which merge holds each block;
    ``shards/v=<n>`` lists the export shards merged so far; ``quarantine/v=<n>`` the rows
    without an ``entity_id``.  A merge rewrites only the blocks its rows fall in, copying
    nothing else, and commits by writing its manifest last: a version counts once its
    manifest is complete (``_SUCCESS``), so a merge stopped halfway is simply redone and
    readers never see half a merge.  Order ids that grow with time keep a daily export
    within a few recent blocks, so a merge costs a pass over those blocks, not over the
    table.  Block membership is a function of the id alone, so an order always lives in
    one block whatever the merge order.
    """

    def __init__(self, spark: SparkSession, folder: str, block_ids: int = BLOCK_IDS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.block_ids = block_ids

    def _block(self) -> Column:
        return F.expr(f"entity_id div {int(self.block_ids)}").alias("block")

    def _versions(self) -> list[int]:
        done = []
        for name in child_dirs(self.spark, f"{self.folder}/manifest"):
            if name.startswith("v=") and name[2:].isdigit() and \
                    exists(self.spark, f"{self.folder}/manifest/{name}/_SUCCESS"):
                done.append(int(name[2:]))
        return sorted(done)

    def version(self) -> int:
        versions = self._versions()
        return versions[-1] if versions else 0

    def _manifest(self, v: int) -> dict[int, int]:
        """Block -> version holding it, for committed version ``v`` (one entry per block)."""
        if v == 0:
            return {}
        rows = self.spark.read.parquet(f"{self.folder}/manifest/v={v}").collect()
        return {int(r["block"]): int(r["version"]) for r in rows}

    def _read_blocks(self, holders: dict[int, int]) -> DataFrame:
        schema = SCHEMAS["shop_order"]
        if not holders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.folder}/data/v={v}/block={b}" for b, v in sorted(holders.items())]
        return (self.spark.read.schema(schema).option("basePath", f"{self.folder}/data")
                .parquet(*paths).select(*ORDER_COLUMNS))

    def read(self) -> DataFrame | None:
        v = self.version()
        if v == 0:
            return None
        return self._read_blocks(self._manifest(v))

    def merged_shards(self) -> dict[str, int]:
        """Each merged shard with the fingerprint of the export that was merged (0 if not known)."""
        v = self.version()
        log = f"{self.folder}/shards/v={v}"
        if v == 0 or not exists(self.spark, log):
            return {}
        return {r["shard"]: r["export"] for r in self.spark.read.parquet(log).collect()}

    def quarantined(self) -> DataFrame:
        """Distinct rows without an ``entity_id`` from merges that were completed.

        What a stopped merge left behind doesn't count, and a repeated one adds nothing.
        """
        paths = [f"{self.folder}/quarantine/v={v}" for v in self._versions()]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["shop_order"])
        return self.spark.read.schema(SCHEMAS["shop_order"]).parquet(*paths).distinct()

    def merge(self, rows: DataFrame, shards: dict[str, int] | None = None) -> int:
        """Merge export rows; returns the new version number.

        ``shards`` names the export shards that ``rows`` hold and their fingerprints.  Where a
        stored row comes from the same shard, the export given now wins.
        """
        rows = rows.select(*ORDER_COLUMNS)
        current_version = self.version()
        holders = self._manifest(current_version)
        held = sorted((self.merged_shards() | (shards or {})).items())
        started = [int(n[2:]) for sub in ("data", "manifest", "shards", "quarantine")
                   for n in child_dirs(self.spark, f"{self.folder}/{sub}")
                   if n.startswith("v=") and n[2:].isdigit()]
        new_version = max(started + [current_version]) + 1
        rows.where(F.col("entity_id").isNull()).write.mode("errorifexists").parquet(
            f"{self.folder}/quarantine/v={new_version}")
        # The blocks this merge touches: at most one entry per block, never per row.
        touched = sorted(r[0] for r in rows.where(F.col("entity_id").isNotNull())
                         .select(self._block()).distinct().collect())
        current = self._read_blocks({b: holders[b] for b in touched if b in holders})
        # Repeated export rows of an order are reduced map-side (a shuffle of the export
        # only); then one range shuffle on (block, entity_id): each task holds a
        # contiguous id range, so the choice against the stored row needs no further
        # shuffle, a large block is split over several tasks, and a block is written as
        # a few files rather than one per task.
        incoming = latest_per_order(rows)
        combined = current.withColumn("incoming", F.lit(False)).unionByName(incoming.withColumn("incoming", F.lit(True)))
        combined = combined.select("incoming", *ORDER_COLUMNS, self._block())
        merged = latest_per_order(combined.repartitionByRange("block", "entity_id"),
                                  within=("block",)).drop("incoming")
        (merged.write.mode("errorifexists").partitionBy("block")
         .parquet(f"{self.folder}/data/v={new_version}"))
        self.spark.createDataFrame(held, "shard string, export long").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self.folder}/shards/v={new_version}")
        holders.update({b: new_version for b in touched})
        self.spark.createDataFrame(sorted(holders.items()), "block long, version int") \
            .coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.folder}/manifest/v={new_version}")
        return new_version


def export_fingerprints(exports: DataFrame) -> dict[str, int]:
    """For each export shard, a number that changes with the files its rows lie in.

    Only the shard column is read.  The driver gets one number per day of exports.
    """
    files = exports.where(F.col("shard").isNotNull()).select(
        "shard", F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
    return dict(map(tuple, files.distinct().groupBy("shard").agg(F.bit_xor("file")).collect()))


def order_upsert_latest(spark: SparkSession, source, table_dir: str | None = None,
                        shards: list[str] | None = None) -> DataFrame:
    """Merge order exports into the current-orders table and return the table.

    ``shards`` lists the export shards to merge (default: every shard that is new or whose files
    have changed since it was merged, in one merge).  An export written anew replaces the rows it
    gave before; orders that it no longer holds keep theirs.  ``table_dir`` defaults to a new folder
    under the checkpoint root.
    """
    t = as_tables(spark, source)
    table = CurrentOrders(spark, table_dir or work_dir(spark, "current_orders"))
    exports = t.shop_order
    if shards is None:
        held = table.merged_shards()
        found = export_fingerprints(exports)
        todo = {shard: files for shard, files in found.items() if held.get(shard) != files}
        same = [shard for shard in found if shard not in todo]
        pending = exports.where(F.col("shard").isNull() | ~F.col("shard").isin(*same)) if same else exports
    else:
        todo = dict.fromkeys(shards, 0)
        pending = exports.where(F.col("shard").isin(*todo))
    if todo or table.version() == 0:
        table.merge(pending, todo)
    return table.read()
