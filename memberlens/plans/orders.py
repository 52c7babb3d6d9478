"""Order reports: shop-wide and per-member orders in the 30 days before each week, the
weekly orders-per-member report, top customers per week, per-warehouse daily counts and
the calendar keys of order dates.

Orders are counted under their order number: the number of the order they replace when
there is one, else their own, so re-exports, repeats and replacements count once.

The 30-day windows [Monday - 30, Monday - 1] of neighbouring weeks overlap, and an order's
local date lies in up to five of them.  Reports per plan or for the whole shop keep these weeks as
bits of one number and count distinct orders and buyers from them (``operators.windows``);
the report per member joins on (customer, Monday).  There is no nested-loop join and no join
on a range condition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import (
    calendar_key, iso_key, iso_key_padded, local_date, local_date_between, monday_start,
    py_monday_start, py_yymmdd, sunday_start, window_mondays, yymmdd,
)
from memberlens.functions.labels import (
    CANCELED, DEACTIVE, EXPRESS_PLAN, is_completed, order_number,
)
from memberlens.operators.windows import days_before_bits, distinct_window_counts
from memberlens.plans.common import days, setup
from memberlens.plans.members import active_by_plan, member_week_rows, stored_movement, week_slice
from memberlens.sources.tables import ShopTables, as_tables

WINDOW_DAYS = 30
SHARD_LOOKBACK_DAYS = 98
TOP_CUSTOMERS = 20


def completed_orders(t: ShopTables, first_day: date, last_day: date,
                     express_only: bool = False, from_shard: str | None = None) -> DataFrame:
    """Completed orders created on local days [first_day, last_day]:
    ``customer_id``, ``order_no``, ``order_date``."""
    orders = t.shards("shop_order", from_shard=from_shard).where(
        is_completed(F.col("status"))
        & local_date_between(F.col("created_at"), first_day, last_day))
    if express_only:
        orders = orders.where(F.col("shipping_plan_id") == EXPRESS_PLAN)
    return orders.select(
        "customer_id",
        order_number(F.col("original_increment_id"), F.col("increment_id")).alias("order_no"),
        local_date(F.col("created_at")).alias("order_date"))


def complete_weeks(as_of: date) -> list[date]:
    """Mondays of the seven complete ISO weeks before as_of's week."""
    return [py_monday_start(as_of) - days(7 * k) for k in range(7, 0, -1)]


def week_of(window: Column, mondays: list[date]) -> Column:
    """The Monday of a window number."""
    return F.date_add(F.lit(mondays[0]), 7 * window)


def shop_orders_by_week(t: ShopTables, as_of: date) -> DataFrame:
    """Per ISO week of the seven complete weeks before as_of's week: completed orders and
    buyers in the 30 days before the week (orders exported from week -14 on)."""
    mondays = complete_weeks(as_of)
    orders = completed_orders(t, mondays[0] - days(WINDOW_DAYS), mondays[-1] - days(1),
                              from_shard=py_yymmdd(py_monday_start(as_of) - days(SHARD_LOOKBACK_DAYS)))
    bits = days_before_bits(F.col("order_date"), mondays, WINDOW_DAYS)
    counts = distinct_window_counts(orders, [], {"total_order_shop": (F.col("order_no"), bits),
                                                 "total_customer_shop": (F.col("customer_id"), bits)}, len(mondays))
    return counts.select(iso_key(week_of(F.col("window"), mondays)).alias("iosyearweek"),
                         "total_order_shop", "total_customer_shop")


def rolling_30d_shop_orders(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Shop-wide completed orders and buyers in the 30 days before each of the last
    seven complete ISO weeks."""
    t, as_of = setup(spark, source, as_of)
    return shop_orders_by_week(t, as_of)


def _matched_orders(t: ShopTables, as_of: date, express_only: bool) -> DataFrame:
    """Completed orders of members listed in the seven-week slice on the order's day,
    with the is_active flag of that day's listing (0 when being deactivated)."""
    monday = py_monday_start(as_of)
    listed = (week_slice(t, as_of)
              .select(F.col("customer_id").alias("l_customer"), F.col("date").alias("l_date"),
                      F.when(F.col("type") == DEACTIVE, 0).otherwise(1).alias("is_active"))
              .distinct())
    orders = completed_orders(t, monday - days(49), monday - days(1), express_only)
    # The list compresses so well that Spark would take it for small enough to broadcast.
    return (orders.join(listed.hint("merge"), (F.col("customer_id") == F.col("l_customer"))
                        & (F.col("order_date") == F.col("l_date")))
            .select("order_no", "customer_id", "order_date", "is_active").distinct())


def member_orders_30d(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Per member (backend id) and ISO week of the slice: completed express orders the
    member placed in the 30 days before the week while listed in the snapshot."""
    t, as_of = setup(spark, source, as_of)
    matched = (_matched_orders(t, as_of, express_only=True)
               .select(F.col("customer_id").alias("o_customer"), "order_no",
                       F.explode(window_mondays(F.col("order_date"), WINDOW_DAYS))
                       .alias("o_monday")))
    member_weeks = (week_slice(t, as_of).where(F.col("cus_backend_id").isNotNull())
                    .select("customer_id", "cus_backend_id",
                            monday_start(F.col("date")).alias("week_monday"),
                            iso_key(F.col("date")).alias("iosyearweek"))
                    .distinct())
    joined = member_weeks.join(matched, (F.col("customer_id") == F.col("o_customer"))
                               & (F.col("week_monday") == F.col("o_monday")), "left")
    return (joined.groupBy(F.col("cus_backend_id").alias("customer_id"), "iosyearweek")
            .agg(F.countDistinct("order_no").alias("orders")))


def weekly_orders_per_subscriber(t: ShopTables, as_of: date, express_only: bool,
                                 movement_rows: DataFrame | None = None,
                                 shop_rows: DataFrame | None = None) -> DataFrame:
    """The weekly orders-per-member report.

    Per ISO week (Y_W) of the seven complete weeks and plan code: orders of members in
    the 30 days before the week and the members who placed them (all, and members in the
    first month of their first period), members in their first month, shop-wide orders
    and buyers of the same windows, and active members of the week and plan (from the
    weekly movement table).  The weekly movement and the shop-wide rows may be passed in as stored.

    Each member-week carries its greatest plan code and first-month flag over the week's
    days.  A member's weeks of one plan are bits of one number, and so are the weeks an order
    counts in, so neither members nor orders are copied week by week.
    """
    mondays = complete_weeks(as_of)
    week = F.datediff(F.date_add("window_start", WINDOW_DAYS), F.lit(mondays[0])) / 7
    weeks = (member_week_rows(t, as_of).groupBy("customer_id", "cus_backend_id", week.cast("int").alias("week"))
             .agg(F.max("product_type").alias("product_type"), F.max("first_month").alias("first_month"))
             .groupBy("customer_id", "cus_backend_id", "product_type", "first_month")
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("week"))).alias("weeks")))
    sales = _matched_orders(t, as_of, express_only).select(
        F.col("customer_id").alias("buyer"), "order_no", "is_active",
        days_before_bits(F.col("order_date"), mondays, WINDOW_DAYS).alias("counts_in"))
    joined = weeks.join(sales, F.col("customer_id") == F.col("buyer"))
    both = F.col("weeks").bitwiseAND(F.col("counts_in"))
    active = F.when(F.col("is_active") == 1, both).otherwise(0)
    first = F.when(F.col("first_month") == 1, active).otherwise(0)
    sold = distinct_window_counts(joined, ["product_type"], {
        "total_order_from_subs": (F.col("order_no"), active),
        "total_purchase_customer": (F.col("buyer"), both),
        "total_order_from_subs_firstmonth": (F.col("order_no"), first),
        "total_purchase_customer_firstmonth": (F.col("buyer"), first),
        "total_active_subs_month": (F.col("cus_backend_id"), first),
    }, len(mondays))
    listed = weeks.groupBy("product_type").agg(F.bit_or("weeks").alias("weeks"))
    every_week = (listed.select("product_type", "weeks", F.explode(F.sequence(F.lit(0), F.lit(len(mondays) - 1))).alias("window"))
                  .where(F.getbit("weeks", F.col("window")) == 1).drop("weeks"))
    per_plan = (every_week.join(sold, ["product_type", "window"], "left").na.fill(0, sold.columns[2:])
                .withColumn("Y_W", iso_key(week_of(F.col("window"), mondays))))
    shop = (shop_orders_by_week(t, as_of) if shop_rows is None else shop_rows).select(
        F.col("iosyearweek").alias("shop_week"),
        "total_order_shop", "total_customer_shop")
    if movement_rows is None:
        movement_rows = stored_movement(t, as_of)
    plans = active_by_plan(movement_rows).select(
        F.col("iosyearweek").alias("plan_week"), F.col("product_type").alias("plan_type"),
        "product_name", "total_active")
    return (per_plan
            .join(shop, F.col("Y_W") == F.col("shop_week"), "left")
            .join(plans, (F.col("Y_W") == F.col("plan_week"))
                  & (F.col("product_type") == F.col("plan_type")), "left")
            .select("Y_W", "product_name", "total_order_from_subs", "total_purchase_customer",
                    F.col("total_active").alias("total_active_subs"),
                    "total_order_from_subs_firstmonth", "total_purchase_customer_firstmonth",
                    "total_active_subs_month", "total_order_shop", "total_customer_shop"))


def weekly_orders_per_subscriber_express(spark: SparkSession, source,
                                         as_of: date | None = None) -> DataFrame:
    """Weekly orders-per-member report over express (plan 3) orders."""
    t, as_of = setup(spark, source, as_of)
    return weekly_orders_per_subscriber(t, as_of, express_only=True)


def weekly_orders_per_subscriber_all(spark: SparkSession, source,
                                     as_of: date | None = None) -> DataFrame:
    """Weekly orders-per-member report over orders of every shipping plan."""
    t, as_of = setup(spark, source, as_of)
    return weekly_orders_per_subscriber(t, as_of, express_only=False)


def top_order_customers_weekly(spark: SparkSession, source) -> DataFrame:
    """The 20 customers with the most completed orders per local ISO week.

    The rank filter lets Spark cut each week to its top 20 inside every map task before
    the shuffle (window group limit), so a week's customers are never sorted in one task.
    """
    t = as_tables(spark, source)
    orders = t.shop_order.where(is_completed(F.col("status")) & F.col("customer_id").isNotNull())
    per_customer = (orders.groupBy(
        iso_key(local_date(F.col("created_at"))).alias("iosyearweek"), "customer_id")
        .agg(F.countDistinct(order_number(F.col("original_increment_id"),
                                          F.col("increment_id"))).alias("orders")))
    ranking = Window.partitionBy("iosyearweek").orderBy(F.col("orders").desc(),
                                                        F.col("customer_id").asc())
    return (per_customer.withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= TOP_CUSTOMERS)
            .select("iosyearweek", "rank", "customer_id", "orders"))


def warehouse_orders_daily(spark: SparkSession, source) -> DataFrame:
    """Orders, buyers, express and canceled orders per local day and processing warehouse."""
    t = as_tables(spark, source)
    no = order_number(F.col("original_increment_id"), F.col("increment_id"))
    per_day = (t.shop_order
               .groupBy(local_date(F.col("created_at")).alias("local_date"),
                        "processing_warehouse_id")
               .agg(F.countDistinct(no).alias("orders"),
                    F.countDistinct("customer_id").alias("buyers"),
                    F.countDistinct(F.when(F.col("shipping_plan_id") == EXPRESS_PLAN, no))
                    .alias("express_orders"),
                    F.countDistinct(F.when(F.col("status") == CANCELED, no))
                    .alias("canceled_orders")))
    warehouses = (t.warehouse_dim.select(F.col("id").alias("wh_id"), "code"))
    return (per_day.join(warehouses, F.col("processing_warehouse_id") == F.col("wh_id"), "left")
            .select("local_date", "processing_warehouse_id", "code", "orders", "buyers",
                    "express_orders", "canceled_orders"))


def order_calendar_keys(spark: SparkSession, source) -> DataFrame:
    """Week keys, week starts and shard text of every local order date."""
    t = as_tables(spark, source)
    d = F.col("local_date")
    return (t.shop_order.where(F.col("created_at").isNotNull())
            .select(local_date(F.col("created_at")).alias("local_date")).distinct()
            .select("local_date", iso_key(d).alias("iso_key"),
                    iso_key_padded(d).alias("iso_key_padded"),
                    calendar_key(d).alias("calendar_key"),
                    sunday_start(d).alias("sunday_start"),
                    monday_start(d).alias("monday_start"),
                    yymmdd(d).alias("shard_text")))
