"""Data-quality reports over the raw exports: per order shard, per snapshot day and per
session shard, with bad order rows set aside in a quarantine folder.

Counting exact repeats needs whole rows: rows are grouped by every column once (partial
aggregation merges repeats inside each task before the shuffle) and all per-shard counts
are sums over those groups weighted by their multiplicity, so each table is scanned once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso_key, utc_date, yymmdd
from memberlens.functions.labels import EXPRESS_PLAN, has_written_date, is_known_package
from memberlens.session import work_dir
from memberlens.sources.tables import as_tables


def _weighted(cond: Column, name: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint") \
        .alias(name)


def _whole_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def quarantine_orders(spark: SparkSession, orders: DataFrame, quarantine_dir: str | None) -> str:
    """Write order rows lacking entity_id or created_at to a new folder; return its path.

    Each run has a folder of its own, so running again repeats no rows in an earlier one.
    """
    target = f"{quarantine_dir.rstrip('/')}/shop_order/run={uuid.uuid4().hex}" if quarantine_dir else \
        work_dir(spark, "quarantine/shop_order")
    bad = orders.where(F.col("entity_id").isNull() | F.col("created_at").isNull())
    bad.write.parquet(target)
    return target


def order_shard_quality(spark: SparkSession, source, quarantine_dir: str | None = None) -> DataFrame:
    """Per order shard: rows, distinct rows, late rows, rows missing customer or
    warehouse, and standard orders whose text holds no real dd/mm/yyyy date.

    Rows with a null entity_id or created_at are written to a new folder in ``quarantine_dir``
    (default: a new folder under the checkpoint root) before the counts are returned.
    """
    t = as_tables(spark, source)
    orders = t.shop_order
    quarantine_orders(spark, orders, quarantine_dir)
    groups = _whole_rows(orders)
    late = F.col("created_at").isNull() | ~F.col("shard").eqNullSafe(
        yymmdd(utc_date(F.col("created_at"))))
    standard = F.coalesce(F.col("shipping_plan_id") != EXPRESS_PLAN, F.lit(True))
    return groups.groupBy("shard").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _weighted(late, "late_rows"),
        _weighted(F.col("customer_id").isNull(), "null_customer"),
        _weighted(F.col("processing_warehouse_id").isNull(), "null_warehouse"),
        _weighted(standard & ~has_written_date(F.col("shipping_description")), "bad_deadline_text"),
    )


def snapshot_quality(spark: SparkSession, source) -> DataFrame:
    """Per snapshot day: rows, members, repeated rows, null types, unknown package names
    and stored week keys that disagree with the date."""
    t = as_tables(spark, source)
    groups = _whole_rows(t.member_snapshot)
    name = F.col("product_name")
    return groups.groupBy("date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.countDistinct("customer_id").alias("members"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _weighted(F.col("type").isNull(), "null_type"),
        _weighted(name.isNotNull() & ~is_known_package(name), "unknown_package"),
        _weighted(~F.col("iosyearweek").eqNullSafe(iso_key(F.col("date"))), "week_mismatch"),
    )


def session_shard_quality(spark: SparkSession, source) -> DataFrame:
    """Per session shard: sessions, sessions without hits, hits, distinct visits, hits
    without a path and sessions exported on another day than they started (UTC)."""
    t = as_tables(spark, source)
    s = t.web_session
    hits = F.col("hits")
    n_hits = F.when(hits.isNull(), 0).otherwise(F.size(hits))
    null_paths = F.when(hits.isNull(), 0).otherwise(
        F.size(F.filter(hits, lambda h: h["page"]["pagePath"].isNull())))
    late = ~F.col("shard").eqNullSafe(yymmdd(utc_date(F.col("visitStartTime"))))
    return s.groupBy("shard").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(n_hits == 0, 1).otherwise(0)).cast("bigint").alias("empty_sessions"),
        F.sum(n_hits).cast("bigint").alias("hits"),
        F.countDistinct("fullVisitorId", "visitId").alias("visits"),
        F.sum(null_paths).cast("bigint").alias("null_paths"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_sessions"),
    )
