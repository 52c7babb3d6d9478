"""The streaming jobs.

State and output live under ``state_dir`` (default: a new folder under the checkpoint
root).  Passing the same ``state_dir`` again resumes from the checkpoint: files already
processed are skipped and keys already seen are not counted twice.

Distinct counters stream the distinct keys (``dropDuplicates``, append mode) into a
Parquet sink, whose commit log makes each micro-batch land exactly once; the count is a
small batch aggregation over the sink.  The order upsert merges each micro-batch into the
versioned current-orders table inside ``foreachBatch``; a merge is idempotent, so a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date
from memberlens.plans.kpi import express_deliveries
from memberlens.plans.loads import CurrentOrders
from memberlens.plans.traffic import landing_visits_by_week
from memberlens.session import work_dir
from memberlens.sources.fs import is_dir
from memberlens.sources.schemas import SCHEMAS
from memberlens.sources.tables import ShopTables, as_tables


def stream_table(t: ShopTables, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or a one-file table) as a stream of its files, by default all at once."""
    path = t.path(name)
    reader = t.spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(t.spark, path):
        return reader.parquet(path)
    parent, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def _run_distinct(keys: DataFrame, key_cols: list[str], state_dir: str) -> DataFrame:
    query = (keys.dropDuplicates(key_cols).writeStream.format("parquet")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .option("path", f"{state_dir}/keys")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return keys.sparkSession.read.parquet(f"{state_dir}/keys")


def stream_trial_joins_daily(spark: SparkSession, source, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct trial customers per local day from a stream of registrations."""
    t = as_tables(spark, source)
    state_dir = state_dir or work_dir(spark, "stream_trial_joins_daily")
    rows = (stream_table(t, "trial_registration", max_files_per_trigger)
            .where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
            .select(local_date(F.col("created_at")).alias("local_date"), "customer_id"))
    keys = _run_distinct(rows, ["local_date", "customer_id"], state_dir)
    return keys.groupBy("local_date").agg(F.count(F.lit(1)).alias("trials"))


def stream_landing_visits(spark: SparkSession, source, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct landing visits per ISO week of shard from a stream of sessions."""
    t = as_tables(spark, source)
    state_dir = state_dir or work_dir(spark, "stream_landing_visits")
    sessions = stream_table(t, "web_session", max_files_per_trigger)
    rows = landing_visits_by_week(sessions).where(F.col("visit").isNotNull()).select(
        "iosyearweek", "visit", F.col("prefixed").cast("int").alias("prefixed"))
    keys = _run_distinct(rows, ["iosyearweek", "visit", "prefixed"], state_dir)
    return keys.groupBy("iosyearweek").agg(
        F.countDistinct("visit").alias("visits"),
        F.countDistinct(F.when(F.col("prefixed") == 1, F.col("visit"))).alias("prefixed_visits"))


def stream_delivery_ontime(spark: SparkSession, source, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running on-time and late express deliveries per local day, deliveries streamed
    against the (static) order table."""
    t = as_tables(spark, source)
    state_dir = state_dir or work_dir(spark, "stream_delivery_ontime")

    class StreamedDeliveries(ShopTables):
        def table(self, name: str) -> DataFrame:
            if name == "delivery_order":
                return stream_table(t, name, max_files_per_trigger)
            return t.table(name)

    streamed = StreamedDeliveries(spark, t.root, t.paths, t.check)
    rows = express_deliveries(streamed, F.lit(True), in_stock_same_region=False)
    keys = _run_distinct(rows.select("data_date", "code", "ontime", "increment_id"),
                         ["data_date", "code", "ontime", "increment_id"], state_dir)
    return keys.groupBy("data_date", "ontime").agg(F.count(F.lit(1)).alias("orders"))


def stream_order_upsert(spark: SparkSession, source, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-orders table up to date from a stream of order exports."""
    t = as_tables(spark, source)
    state_dir = state_dir or work_dir(spark, "stream_order_upsert")
    table = CurrentOrders(spark, f"{state_dir}/current_orders")

    def merge_batch(batch: DataFrame, _epoch: int) -> None:
        table.merge(batch)

    query = (stream_table(t, "shop_order", max_files_per_trigger).writeStream
             .foreachBatch(merge_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = table.read()
    if current is None:
        current = spark.createDataFrame([], SCHEMAS["shop_order"])
    return current.select("entity_id", "increment_id", "customer_id", "created_at", "status",
                          "shipping_plan_id", "shard")

