"""Membership-snapshot reports: new subscriptions, weekly movement, active members per
plan, package-name classes, daily active members and the member-week plan table.

``member_snapshot`` holds one row per member per day.  Plan notes:

* date windows are literals on the ``date`` column, pushed into the Parquet scan (and a
  partition filter when the snapshot is stored by day);
* "rank 1 within the customer" becomes "the customer's smallest week key", one grouped
  aggregate joined back, so no customer's history is ever sorted in one task;
* per-customer "earliest new-subscription start inside the slice" likewise is a grouped
  minimum joined back rather than a window over the customer.
"""

from __future__ import annotations

import zlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso_key, monday_start, py_monday_start
from memberlens.functions.labels import (
    DEACTIVE, NEW_SUBSCRIPTION, TOTAL_LABEL, is_listed_active,
    label_plan_code, package_label, plan_code,
)
from memberlens.operators.aggregates import union_all
from memberlens.plans.common import days, setup
from memberlens.plans.trials import rolling_week_start
from memberlens.session import work_dir
from memberlens.sources.fs import fingerprint
from memberlens.sources.tables import ShopTables, as_tables

JOINS, EXPIRED, ACTIVE = "C.Joins", "B.Expired", "A.Active"
AUTO_RENEW_OK = 1
#: Table property that names the files a stored result was built from.
BUILT_FROM = "memberlens.built_from"


def _rolling_rows(t: ShopTables, as_of: date) -> DataFrame:
    return t.member_snapshot.where(
        (F.col("date") >= F.lit(rolling_week_start(as_of))) & (F.col("date") <= F.lit(as_of)))


def new_subscriptions_by_platform(spark: SparkSession, source,
                                  as_of: date | None = None) -> DataFrame:
    """New-subscription snapshot rows per package label, stored week key and platform."""
    t, as_of = setup(spark, source, as_of)
    rows = _rolling_rows(t, as_of).where(F.col("type") == NEW_SUBSCRIPTION)
    return (rows.groupBy(package_label(F.col("product_name")).alias("product_name"),
                         "iosyearweek", "platform")
            .agg(F.count(F.lit(1)).alias("count")))


def new_subscriptions_by_type(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Weekly new subscriptions per package: new vs returning customer, auto-renewed or not.

    A customer is new in the week whose key is its smallest week key over all history
    (compared as text, so '2019-10' comes before '2019-9'); auto-renewed means the
    subscription's order code has a successful renewal charge.
    """
    t, as_of = setup(spark, source, as_of)
    subs = (t.member_snapshot.where(F.col("type") == NEW_SUBSCRIPTION)
            .select("iosyearweek", "product_id", "order_id", "order_code",
                    package_label(F.col("product_name")).alias("label"), "date", "customer_id")
            .distinct())
    firsts = subs.groupBy(F.col("customer_id").alias("first_customer")).agg(
        F.min("iosyearweek").alias("first_week"))
    charged = (t.sub_purchase.where(F.col("status") == AUTO_RENEW_OK)
               .select(F.col("order_code").alias("charged_code")).distinct())
    recent = subs.where((F.col("date") >= F.lit(rolling_week_start(as_of)))
                        & (F.col("date") <= F.lit(as_of)))
    # Both grow with the customers, so neither is broadcast, however well its files compress.
    ranked = (recent
              .join(firsts.hint("merge"), F.col("customer_id").eqNullSafe(F.col("first_customer")), "left")
              .join(charged.hint("merge"), F.col("order_code") == F.col("charged_code"), "left"))
    first = F.col("iosyearweek") == F.col("first_week")
    auto = F.col("charged_code").isNotNull()
    kind = (F.when(first & auto, F.lit("New subscriber - CC"))
            .when(first, F.lit("New subscriber - NCC"))
            .when(auto, F.lit("Return Customer - CC"))
            .otherwise(F.lit("Return Customer - Other")))
    return (ranked.groupBy("iosyearweek", F.col("label").alias("product_name"),
                           kind.alias("Customer_type"))
            .agg(F.count(F.lit(1)).alias("New_subscription")))


def movement(t: ShopTables, as_of: date) -> DataFrame:
    """Active, expired (negative) and joining members per week and package, plus totals."""
    type_ = F.col("type")
    change = (F.when(type_ == NEW_SUBSCRIPTION, F.lit(JOINS))
              .when(type_ == DEACTIVE, F.lit(EXPIRED))
              .otherwise(F.lit(ACTIVE)))
    packages = (_rolling_rows(t, as_of)
                .groupBy("iosyearweek", change.alias("type_transformation"),
                         package_label(F.col("product_name")).alias("product_name"))
                .agg(F.countDistinct("customer_id").alias("n"))
                .select("iosyearweek", "type_transformation", "product_name",
                        F.when(F.col("type_transformation") == EXPIRED, -F.col("n"))
                        .otherwise(F.col("n")).alias("qty")))
    totals = (packages.groupBy("iosyearweek", "type_transformation")
              .agg(F.sum("qty").cast("bigint").alias("qty"))
              .select("iosyearweek", "type_transformation",
                      F.lit(TOTAL_LABEL).alias("product_name"), "qty"))
    return union_all([packages, totals])


def subscriber_movement_weekly(spark: SparkSession, source,
                               as_of: date | None = None) -> DataFrame:
    """Per week and package: active, expired (negated) and joining members, plus totals
    over packages (a customer in two packages counts in both).

    The result is stored as a table of the session's catalogue, which the weekly orders
    reports read; running this again replaces it.
    """
    t, as_of = setup(spark, source, as_of)
    return store_movement(t, as_of, movement(t, as_of))


def movement_table(t: ShopTables, as_of: date) -> str:
    """The name of the stored weekly movement: one for each snapshot table and reporting day."""
    source = zlib.crc32(t.path("member_snapshot").encode())
    return f"subscriber_movement_weekly_{as_of:%Y%m%d}_{source:08x}"


def store_movement(t: ShopTables, as_of: date, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the weekly movement, with a note of the snapshot files it was built from.

    Each run writes a folder of its own, so readers of the table as it was are not disturbed.
    The note comes last and describes the files as they were before the rows were read: a
    table that a stopped run or a changing snapshot left behind is built again.
    """
    name, built_from = movement_table(t, as_of), fingerprint(t.spark, t.path("member_snapshot"))
    rows.write.mode("overwrite").option("path", work_dir(t.spark, "subscriber_movement_weekly")).saveAsTable(name)
    t.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{BUILT_FROM}' = '{built_from}')")
    return t.spark.table(name)


def stored_movement(t: ShopTables, as_of: date) -> DataFrame:
    """The weekly movement as stored, stored anew if it is missing or the snapshot's files have changed."""
    name = movement_table(t, as_of)
    if t.spark.catalog.tableExists(name):
        notes = {row.key: row.value for row in t.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if notes.get(BUILT_FROM) == fingerprint(t.spark, t.path("member_snapshot")):
            return t.spark.table(name)
    return store_movement(t, as_of, movement(t, as_of))


def active_by_plan(movement_rows: DataFrame) -> DataFrame:
    """Active members per week and package label, with the label's plan code."""
    active = movement_rows.where((F.col("type_transformation") == ACTIVE)
                                 & F.col("product_name").isNotNull()
                                 & (F.col("product_name") != TOTAL_LABEL))
    return (active.groupBy("iosyearweek", "product_name",
                           label_plan_code(F.col("product_name")).alias("product_type"))
            .agg(F.sum("qty").cast("bigint").alias("total_active")))


def weekly_active_by_plan(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Active members per ISO week and package, as the weekly orders reports read them."""
    t, as_of = setup(spark, source, as_of)
    return active_by_plan(movement(t, as_of))


def package_name_classes(spark: SparkSession, source) -> DataFrame:
    """Every distinct stored package name with its label, plan code and row count."""
    t = as_tables(spark, source)
    return (t.member_snapshot.groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"))
            .select("product_name",
                    package_label(F.col("product_name")).alias("label"),
                    plan_code(F.col("product_name")).alias("plan_code"), "rows"))


def active_members_daily(spark: SparkSession, source) -> DataFrame:
    """Distinct active members per snapshot day, per package label and overall ('all').

    One aggregation by (day, customer) gathers each member's labels of the day (at most
    six); the labels plus 'all' are then exploded and counted, so the table is scanned
    once and a member in two packages counts once in 'all'.
    """
    t = as_tables(spark, source)
    listed = t.member_snapshot.where(is_listed_active(F.col("type"))
                                     & F.col("customer_id").isNotNull())
    per_member = (listed.groupBy("date", "customer_id")
                  .agg(F.collect_set(package_label(F.col("product_name"), "unknown"))
                       .alias("labels")))
    return (per_member
            .select("date", F.explode(F.array_union(F.col("labels"), F.array(F.lit("all"))))
                    .alias("label"))
            .groupBy("date", "label").agg(F.count(F.lit(1)).alias("members")))


# ---- the member-week table of the weekly orders reports --------------------------------

def week_slice(t: ShopTables, as_of: date) -> DataFrame:
    """Snapshot rows of the seven complete ISO weeks before as_of's week."""
    monday = py_monday_start(as_of)
    return t.member_snapshot.where((F.col("date") >= F.lit(monday - days(49)))
                                   & (F.col("date") <= F.lit(monday - days(1))))


def flag_first_month(slice_rows: DataFrame) -> DataFrame:
    """Add ``first_month``: 1 on the 30th day of the member's first period in the slice.

    The first period starts at the earliest ``created_date`` among the customer's
    new-subscription rows of the slice; a grouped minimum joined back on the customer.
    """
    firsts = (slice_rows.where(F.col("type") == NEW_SUBSCRIPTION)
              .groupBy(F.col("customer_id").alias("f_customer"))
              .agg(F.min("created_date").alias("first_created")))
    joined = slice_rows.join(firsts.hint("merge"), F.col("customer_id").eqNullSafe(F.col("f_customer")), "left")
    flag = ((F.col("created_date") == F.col("first_created"))
            & (F.col("date") == F.date_add(F.col("created_date"), 30)))
    return joined.drop("f_customer").withColumn(
        "first_month", F.coalesce(flag, F.lit(False)).cast("int"))


def member_week_rows(t: ShopTables, as_of: date) -> DataFrame:
    """Slice rows with plan code, first-month flag, week key and the week's order window."""
    monday = monday_start(F.col("date"))
    return (flag_first_month(week_slice(t, as_of))
            .select("customer_id", "cus_backend_id", "date", "type",
                    iso_key(F.col("date")).alias("Y_W"),
                    F.date_sub(monday, 30).alias("window_start"),
                    F.date_sub(monday, 1).alias("window_end"),
                    "first_month",
                    plan_code(F.col("product_name")).alias("product_type")))


def member_week_plan(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Per member and snapshot day of the last seven complete ISO weeks: greatest plan
    code (text order), first-month flag and the 30-day order window before the week."""
    t, as_of = setup(spark, source, as_of)
    return (member_week_rows(t, as_of)
            .groupBy(F.col("cus_backend_id").alias("customer_id"), "Y_W", "window_start",
                     "window_end", "date", "first_month")
            .agg(F.max("product_type").alias("product_type")))


def first_month_members(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Members on the 30th day of their first paid period within the seven-week slice."""
    t, as_of = setup(spark, source, as_of)
    return (flag_first_month(week_slice(t, as_of))
            .where((F.col("first_month") == 1) & F.col("cus_backend_id").isNotNull())
            .select(F.col("cus_backend_id").alias("customer_id"), "date")
            .distinct()
            .select("customer_id", "date", iso_key(F.col("date")).alias("iosyearweek")))

