"""Delivery reports: promised deadlines, on-time shares of express deliveries, delivery
times of express versus standard orders, order replacement links and replacement chains.

Plan notes:

* an order's promised deadline comes from its commitment time (express orders) or
  from the first dd/mm/yyyy in its own shipping text, or in the text of the canceled
  order it replaces; the self-join only touches replacement rows of standard orders
  and canceled rows, each reduced to distinct (number, deadline) before the shuffle;
* delivery windows are folded into literals and stated on the raw UTC instant so the
  Parquet reader skips row groups; the warehouse dimension is broadcast after a size
  check; the weekly and all-warehouse sums are windows over the small per-day result;
* delivery-time quantiles are exact over whole minutes, whose partial counters merge
  map-side, so a hot warehouse is not gathered into one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import (
    calendar_key, iso_key, local_date, local_ts, local_ts_between, ntz_literal, py_yymmdd,
)
from memberlens.functions.labels import CANCELED, EXPRESS_PLAN, written_deadline
from memberlens.operators.chains import chain_roots
from memberlens.plans.common import days, end_of_day, setup
from memberlens.plans.kpi import express_deliveries
from memberlens.sources.tables import ShopTables, as_tables

LOOKBACK_DAYS = 50


def deadlines(t: ShopTables) -> DataFrame:
    """Distinct (increment_id, metric, delivery_deadline) over all order rows."""
    orders = t.shop_order
    express = F.col("shipping_plan_id") == EXPRESS_PLAN
    standard = F.coalesce(~express, F.lit(True))
    own = orders.where(express | F.col("original_increment_id").isNull()).select(
        "increment_id", F.when(express, F.lit("express")).otherwise("standard").alias("metric"),
        F.when(express, local_ts(F.col("delivery_commitment_time")))
        .otherwise(written_deadline(F.col("shipping_description"))).alias("delivery_deadline"))
    replacements = (orders.where(standard & F.col("original_increment_id").isNotNull())
                    .select("increment_id", "original_increment_id").distinct())
    canceled = (orders.where(F.col("status") == CANCELED)
                .select(F.col("increment_id").alias("canceled_id"),
                        written_deadline(F.col("shipping_description")).alias("canceled_deadline"))
                .distinct())
    by_original_text = (replacements
                        .join(canceled, F.col("original_increment_id") == F.col("canceled_id"),
                              "left")
                        .select("increment_id", F.lit("standard").alias("metric"),
                                F.col("canceled_deadline").alias("delivery_deadline")))
    return own.unionByName(by_original_text).distinct()


def order_delivery_deadline(spark: SparkSession, source) -> DataFrame:
    """Promised delivery deadline (local, zone-less) and service class of every order."""
    return deadlines(as_tables(spark, source))


def _per_day(deliveries: DataFrame) -> DataFrame:
    return (deliveries.groupBy("data_date", F.col("code").alias("attribute"), "ontime")
            .agg(F.countDistinct("increment_id").alias("no_orders")))


def delivery_shares(per_day: DataFrame) -> DataFrame:
    """Add the weekly and all-warehouse sums and the three on-time shares."""
    week = calendar_key(F.col("data_date"))
    by_day = Window.partitionBy("data_date", "attribute")
    by_week = Window.partitionBy("yearweek", "attribute", "ontime")
    by_week_all = Window.partitionBy("yearweek", "attribute")
    all_by_week = Window.partitionBy("yearweek", "ontime")
    all_week = Window.partitionBy("yearweek")
    rows = per_day.withColumn("yearweek", week)
    rows = rows.select(
        "data_date", "attribute", "no_orders", "ontime", "yearweek",
        F.sum("no_orders").over(by_day).alias("totalbyday"),
        F.sum("no_orders").over(by_week).alias("no_ordersbyweek"),
        F.sum("no_orders").over(by_week_all).alias("totalbyweek"),
        F.sum("no_orders").over(all_by_week).alias("all_no_ordersbyweek"),
        F.sum("no_orders").over(all_week).alias("all_totalbyweek"),
    )
    return rows.select(
        "*",
        (F.col("no_orders") / F.col("totalbyday")).alias("pctbyday"),
        (F.col("no_ordersbyweek") / F.col("totalbyweek")).alias("pctbyweek"),
        (F.col("all_no_ordersbyweek") / F.col("all_totalbyweek")).alias("all_pctbyweek"),
    )


def ontime_delivery_share(spark: SparkSession, source, as_of: date | None = None,
                          now: datetime | None = None) -> DataFrame:
    """On-time share of express deliveries per local day and warehouse code over the
    50 days up to ``now`` (local datetime; default the end of the reporting day), with
    weekly (calendar-year week key) and all-warehouse shares."""
    t, as_of = setup(spark, source, as_of)
    now = now or end_of_day(as_of)
    window = local_ts_between(F.col("actual_delivery"), now - days(LOOKBACK_DAYS), now)
    return delivery_shares(_per_day(express_deliveries(t, window, in_stock_same_region=False)))


def ontime_express_history(spark: SparkSession, source) -> DataFrame:
    """On-time and late express deliveries per local day and warehouse code, all history."""
    t = as_tables(spark, source)
    deliveries = express_deliveries(t, F.lit(True), in_stock_same_region=False)
    return (deliveries.groupBy("data_date", "code", "ontime")
            .agg(F.countDistinct("increment_id").alias("orders")))


def order_replacement_link(spark: SparkSession, source) -> DataFrame:
    """Each replacement order with the canceled order it replaces and both local dates."""
    t = as_tables(spark, source)
    orders = t.shop_order
    replacing = (orders.where(F.col("original_increment_id").isNotNull())
                 .select("increment_id", "original_increment_id",
                         local_date(F.col("created_at")).alias("order_date"))
                 .distinct())
    canceled = (orders.where(F.col("status") == CANCELED)
                .select(F.col("increment_id").alias("canceled_id"),
                        local_date(F.col("created_at")).alias("original_order_date"))
                .distinct())
    return (replacing.join(canceled, F.col("original_increment_id") == F.col("canceled_id"))
            .select("increment_id", "original_increment_id", "order_date",
                    "original_order_date")
            .distinct())


def order_chain_root(spark: SparkSession, source) -> DataFrame:
    """For every replacement order, the first order of its chain and the chain length."""
    t = as_tables(spark, source)
    edges = (t.shop_order.where(F.col("original_increment_id").isNotNull())
             .select(F.col("increment_id").alias("src"),
                     F.col("original_increment_id").alias("dst")))
    return chain_roots(edges).select(
        F.col("src").alias("increment_id"), F.col("root").alias("root_increment_id"), "depth")


def express_delivery_delay_by_plan(spark: SparkSession, source) -> DataFrame:
    """Delivery time of express versus standard orders per warehouse code and ISO week.

    A delivery is a distinct (order, warehouse code, service, week, order time, delivery
    time) among orders joined to their delivered rows; ``service`` is 'express' for shipping
    plan 3 and 'standard' otherwise (a null plan is a standard order).  Delivery time is
    counted in whole minutes from the order to the delivery (floor, so early deliveries
    in the odd rows stay negative) and the week is that of the local delivery day.
    Columns: code, iosyearweek, service, deliveries (distinct orders), mean_hours,
    p50_hours, p90_hours.

    The quantiles are exact (linear interpolation between ranks).  Spark's exact
    percentile keeps one counter per distinct value and merges partial counters across
    tasks, so a warehouse holding a large share of all deliveries costs memory in the
    number of distinct minute values of its week, not in its rows.
    """
    t = as_tables(spark, source)
    orders = t.shop_order.select(
        "entity_id", "increment_id", "created_at", "processing_warehouse_id",
        F.when(F.col("shipping_plan_id") == EXPRESS_PLAN, F.lit("express"))
        .otherwise(F.lit("standard")).alias("service"))
    deliveries = (t.delivery_order.where(F.col("actual_delivery").isNotNull())
                  .select("order_id", "actual_delivery"))
    warehouses = t.warehouse_dim.select(F.col("id").alias("wh_id"), "code")
    pairs = (orders.join(deliveries, F.col("entity_id") == F.col("order_id"))
             .join(warehouses, F.col("processing_warehouse_id") == F.col("wh_id"), "left"))
    week = iso_key(local_date(F.col("actual_delivery"))).alias("iosyearweek")
    # One row per order and group: its distinct (order time, delivery time) pairs, so
    # repeated export rows of an order merge map-side before the shuffle.
    per_order = pairs.groupBy("code", week, "service", "increment_id").agg(
        F.collect_set(F.struct("created_at", "actual_delivery")).alias("times"))
    rows = per_order.select("code", "iosyearweek", "service",
                            F.posexplode("times").alias("pos", "time"))
    minutes = F.floor((F.unix_micros(F.col("time.actual_delivery"))
                       - F.unix_micros(F.col("time.created_at"))) / 6e7)
    q = F.percentile(minutes, [0.5, 0.9])
    return (rows.groupBy("code", "iosyearweek", "service")
            .agg(F.count(F.when(F.col("pos") == 0, 1)).alias("deliveries"),
                 (F.avg(minutes) / 60.0).alias("mean_hours"), q.alias("q"))
            .select("code", "iosyearweek", "service", "deliveries", "mean_hours",
                    (F.col("q")[0] / 60.0).alias("p50_hours"),
                    (F.col("q")[1] / 60.0).alias("p90_hours")))


def orders_as_exported(t: ShopTables, to_shard: str) -> DataFrame:
    """Every order as its latest export up to ``to_shard`` shows it, with its written deadline.

    The deadline is read before orders are grouped, so shipping texts are not shuffled.
    """
    orders = t.shards("shop_order", to_shard=to_shard).where(F.col("entity_id").isNotNull())
    express = F.coalesce(F.col("shipping_plan_id") == EXPRESS_PLAN, F.lit(False))
    row = F.struct("shard", "increment_id", "original_increment_id", "status", "is_virtual", "processing_warehouse_id",
                   express.alias("express"),
                   F.when(express, local_ts(F.col("delivery_commitment_time")))
                   .when(F.col("original_increment_id").isNull(), written_deadline(F.col("shipping_description")))
                   .alias("own_deadline"))
    return orders.groupBy("entity_id").agg(F.max(row).alias("r")).select("entity_id", "r.*")


def overdue_orders(spark: SparkSession, source, as_of: date | None = None, now: datetime | None = None) -> DataFrame:
    """Every order still open after its promised delivery, with the hours it is overdue.

    ``now`` is a local datetime (default: the end of the reporting day).  Exports and deliveries
    after it are not looked at.  Deadlines follow ``order_delivery_deadline``; if the replaced
    order has several, the latest counts.  Columns: entity_id, increment_id, code, metric,
    delivery_deadline, hours_overdue.
    """
    t, as_of = setup(spark, source, as_of)
    now = now or end_of_day(as_of)
    to_shard = py_yymmdd(now.date())
    still_open = orders_as_exported(t, to_shard).where(
        (F.col("status") == "processing") & (F.coalesce("is_virtual", F.lit(0)) == 0) & (F.col("processing_warehouse_id") != 0))
    replaced = (t.shards("shop_order", to_shard=to_shard).where(F.col("status") == CANCELED)
                .groupBy(F.col("increment_id").alias("replaced_id"))
                .agg(F.max(written_deadline(F.col("shipping_description"))).alias("replaced_deadline")))
    delivered = t.delivery_order.where(local_ts(F.col("actual_delivery")) <= ntz_literal(now)).select("order_id")
    warehouses = t.warehouse_dim.select(F.col("id").alias("wh_id"), "code")
    by_original = ~F.col("express") & (F.col("original_increment_id") == F.col("replaced_id"))
    return (still_open.join(delivered, F.col("entity_id") == F.col("order_id"), "left_anti")
            .join(replaced, by_original, "left")
            .withColumn("delivery_deadline", F.coalesce("own_deadline", "replaced_deadline"))
            .where(F.col("delivery_deadline") < ntz_literal(now))
            .join(warehouses, F.col("processing_warehouse_id") == F.col("wh_id"), "left")
            .select("entity_id", "increment_id", "code", F.when(F.col("express"), "express").otherwise("standard").alias("metric"),
                    "delivery_deadline",
                    (F.timestamp_diff("MICROSECOND", F.col("delivery_deadline"), ntz_literal(now)) / 3.6e9).alias("hours_overdue")))
