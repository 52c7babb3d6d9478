"""Approximate reports: sketch-based distinct counts and quantiles.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``) and quantiles
its Greenwald-Khanna sketch (``percentile_approx``); both merge partial sketches per task
before the shuffle, so memory per group is fixed however many rows the group holds.

Error budgets: an HLL sketch with ``2**lg_k`` buckets has a relative standard error of
about ``1.04 / sqrt(2**lg_k)``: lg_k 16 gives 0.4% (2% is five standard errors) and
lg_k 14 gives 0.8% (3% is almost four).  Small groups stay in the sketch's exact list
mode, so a count of a few dozen keys is not off by a collision.  An accuracy of 10,000
keeps a quantile's rank within 1/10,000 of the requested one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso_key, iso_key_padded, local_date, shard_date
from memberlens.functions.labels import EXPRESS_PLAN, is_completed, order_number
from memberlens.plans.traffic import landing_counts, session_landing
from memberlens.sources.tables import as_tables

VISITS_LG_K = 14
BUYERS_LG_K = 16
QUANTILE_ACCURACY = 10_000


def sketch_count(column, lg_k: int):
    """Approximate distinct non-null values of ``column`` through an HLL sketch."""
    col = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_weekly_landing_visits(spark: SparkSession, source) -> DataFrame:
    """Landing-page visits per ISO week and entry-path class over all shards, approximate."""
    t = as_tables(spark, source)
    per_session = session_landing(t.web_session, iso_key_padded(shard_date(F.col("shard"))))
    return landing_counts(per_session, lambda c: sketch_count(c, VISITS_LG_K))


def approx_distinct_buyers_daily(spark: SparkSession, source) -> DataFrame:
    """Approximate distinct buyers and completed order numbers per local day."""
    t = as_tables(spark, source)
    orders = t.shop_order.where(is_completed(F.col("status")))
    return (orders.groupBy(local_date(F.col("created_at")).alias("local_date"))
            .agg(sketch_count(F.col("customer_id"), BUYERS_LG_K).alias("buyers"),
                 sketch_count(order_number(F.col("original_increment_id"),
                                           F.col("increment_id")), BUYERS_LG_K)
                 .alias("orders")))


def approx_delivery_delay_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate median and 90th percentile of express delivery hours per warehouse
    code and ISO week of the local delivery date; exact delivery counts."""
    t = as_tables(spark, source)
    orders = (t.shop_order.where(F.col("shipping_plan_id") == EXPRESS_PLAN)
              .select("entity_id", "increment_id", "created_at", "processing_warehouse_id"))
    deliveries = (t.delivery_order.where(F.col("actual_delivery").isNotNull())
                  .select("order_id", "actual_delivery"))
    warehouses = t.warehouse_dim.select(F.col("id").alias("wh_id"), "code")
    pairs = (orders.join(deliveries, F.col("entity_id") == F.col("order_id"))
             .join(warehouses,
                   F.col("processing_warehouse_id") == F.col("wh_id"), "left"))
    hours = (F.unix_micros(F.col("actual_delivery")) - F.unix_micros(F.col("created_at"))) / 3.6e9
    rows = pairs.select(
        "increment_id", "actual_delivery", "code",
        iso_key(local_date(F.col("actual_delivery"))).alias("iosyearweek"),
        hours.alias("hours")).distinct()
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("code", "iosyearweek")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
            .select("code", "iosyearweek", "deliveries",
                    F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))

