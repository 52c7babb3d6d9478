"""Reports that follow members over time: the daily list checked against the subscriptions,
what members take after a package ends, whether joining makes them order more, a profile of
every customer, and the history of the list in a few rows per member.

Plan notes:

* the list and the subscriptions are compared as date ranges, by a sweep over their ends
  (``operators.intervals``), never by one row per subscription and day;
* a period of the snapshot is reduced to one row before its successor is looked up, so the
  window over a customer sees its periods and not its days;
* an order is compared with its customer's own joining day after an equality join on the
  customer; orders are distinct before the join and counted per order number after it, so a
  customer with very many orders is not counted in one task.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import iso_key, local_date, local_date_between
from memberlens.functions.labels import DEACTIVE, is_completed, order_number, package_label
from memberlens.operators.intervals import merge_date_ranges, one_sided_ranges
from memberlens.plans.common import setup
from memberlens.session import work_dir
from memberlens.sources.tables import ShopTables, as_tables

UPLIFT_DAYS = 30
UNKNOWN_PACKAGE = "unknown"


def snapshot_subscription_audit(spark: SparkSession, source) -> DataFrame:
    """Runs of days on which the daily membership list and the subscriptions disagree.

    ``missing`` days are covered by a paid-up subscription (status 1) but not on the list,
    ``extra`` ones are on the list but not covered.  A subscription listed under another
    customer is missing for one and extra for the other.  Only days between the list's first
    and last count.  Columns: subscription_id, customer_id, problem, from_date, to_date, days.
    """
    t = as_tables(spark, source)
    first_day, last_day = t.member_snapshot.agg(F.min("date"), F.max("date")).first()
    keys = ["subscription_id", "customer_id"]
    dated = (F.lit(first_day is not None) & (F.col("status") == 1)
             & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    covered = t.member_subscription.where(dated).select(
        F.col("id").alias("subscription_id"), "customer_id", F.lit(True).alias("covered"),
        F.greatest(local_date(F.col("start_date")), F.lit(first_day)).alias("start"),
        F.least(local_date(F.col("end_date")), F.lit(last_day)).alias("end"))
    listed = t.member_snapshot.select(
        F.col("order_id").alias("subscription_id"), "customer_id", F.lit(False).alias("covered"),
        F.col("date").alias("start"), F.col("date").alias("end"))
    return one_sided_ranges(covered.unionByName(listed), keys, "covered", "start", "end").select(
        *keys, F.when(F.col("first"), F.lit("missing")).otherwise(F.lit("extra")).alias("problem"),
        "from_date", "to_date", (F.datediff("to_date", "from_date") + 1).alias("days"))


def membership_periods(t: ShopTables) -> DataFrame:
    """One row per customer and subscription of the snapshot: start, package and, if it has
    ended, its last day (``ended``)."""
    return (t.member_snapshot.groupBy("customer_id", "order_id")
            .agg(F.min("created_date").alias("start"),
                 F.max(package_label(F.col("product_name"), UNKNOWN_PACKAGE)).alias("package"),
                 F.max(F.when(F.col("type") == DEACTIVE, F.col("date"))).alias("ended")))


def package_transitions(spark: SparkSession, source) -> DataFrame:
    """What members take when a package ends, per week of ending.

    The next period is the customer's following one by start and subscription id, after any
    gap; ``none`` stands for no further period.  Columns: iosyearweek, package, next_package,
    periods and their share of all periods of that package ending in that week.
    """
    by_start = Window.partitionBy("customer_id").orderBy("start", "order_id")
    following = F.coalesce(F.lead("package").over(by_start), F.lit("none"))
    ended = (membership_periods(as_tables(spark, source)).withColumn("next_package", following)
             .where(F.col("ended").isNotNull()))
    counts = (ended.groupBy(iso_key(F.col("ended")).alias("iosyearweek"), "package", "next_package")
              .agg(F.count(F.lit(1)).alias("periods")))
    of_package = F.sum("periods").over(Window.partitionBy("iosyearweek", "package"))
    return counts.withColumn("share", F.col("periods") / of_package)


def snapshot_periods(rows: DataFrame) -> DataFrame:
    """Runs of consecutive dates on which the same values were listed, with ``valid_from`` and ``valid_to``.

    Every column but ``date`` and the week key belongs to the values; nulls equal nulls.
    """
    values = [name for name in rows.columns if name not in ("date", "iosyearweek")]
    listed = rows.select(F.struct(*values).alias("values"), F.col("date").alias("first"), F.col("date").alias("last"))
    return merge_date_ranges(listed, "values", "first", "last").select(
        "values.*", F.col("spell_start").alias("valid_from"), F.col("spell_end").alias("valid_to"))


def members_on(history: DataFrame, day: date) -> DataFrame:
    """The distinct rows of the daily list of ``day``, without date and week key, from the stored history."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day))).drop("valid_from", "valid_to")


def member_history(spark: SparkSession, source, history_dir: str | None = None) -> DataFrame:
    """The daily membership lists shrunk to periods, written as a table and read back.

    ``members_on`` restores the list of any day.  The table goes to a new folder ``run=<id>`` in
    ``history_dir`` (default: under the checkpoint root).
    """
    path = f"{history_dir.rstrip('/')}/run={uuid.uuid4().hex}" if history_dir else work_dir(spark, "member_history")
    snapshot_periods(as_tables(spark, source).member_snapshot).write.parquet(path)
    return spark.read.parquet(path)


def first_memberships(t: ShopTables) -> DataFrame:
    """Each customer's first active subscription: ``member``, the local day ``joined``, and
    ``entry``, which tells a trial from a paid one."""
    firsts = (t.member_subscription.where(F.col("status") == 1).groupBy("customer_id")
              .agg(F.min(F.struct("start_date", "id")).alias("f")))
    trials = t.trial_registration.select("trial_sub_id").distinct()
    return (firsts.join(trials, F.col("f.id") == F.col("trial_sub_id"), "left")
            .select(F.col("customer_id").alias("member"), local_date(F.col("f.start_date")).alias("joined"),
                    F.when(F.col("trial_sub_id").isNotNull(), "trial").otherwise("paid").alias("entry")))


def membership_order_uplift(spark: SparkSession, source) -> DataFrame:
    """Completed orders in the 30 days before and from joining, per week of joining and entry.

    Only customers whose 60 days all lie within the order history count; those without orders
    count as members too.  An order number with rows on both sides counts in both.
    Columns: iosyearweek, entry, members, orders_before, orders_after, uplift (null without
    orders before).
    """
    t = as_tables(spark, source)
    ordered = local_date(F.col("created_at"))
    first_day, last_day = map(F.lit, t.shop_order.agg(F.min(ordered), F.max(ordered)).first())
    members = first_memberships(t).where(
        (F.date_sub("joined", UPLIFT_DAYS) >= first_day) & (F.date_add("joined", UPLIFT_DAYS - 1) <= last_day)) \
        .withColumn("iosyearweek", iso_key(F.col("joined")))
    orders = (t.shop_order.where(is_completed(F.col("status")) & F.col("customer_id").isNotNull())
              .select("customer_id", order_number(F.col("original_increment_id"), F.col("increment_id")).alias("order_no"),
                      ordered.alias("ordered")).distinct())
    after = F.datediff("ordered", "joined")
    per_order = (orders.join(members, F.col("customer_id") == F.col("member"))
                 .where(after.between(-UPLIFT_DAYS, UPLIFT_DAYS - 1))
                 .groupBy("iosyearweek", "entry", "customer_id", "order_no")
                 .agg(F.max((after < 0).cast("int")).alias("before"), F.max((after >= 0).cast("int")).alias("after")))
    sums = (per_order.groupBy(F.col("iosyearweek").alias("week"), F.col("entry").alias("kind"))
            .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    counts = members.groupBy("iosyearweek", "entry").agg(F.count(F.lit(1)).alias("members"))
    before, after = F.coalesce("before", F.lit(0)), F.coalesce("after", F.lit(0))
    return (counts.join(sums, (F.col("iosyearweek") == F.col("week")) & (F.col("entry") == F.col("kind")), "left")
            .select("iosyearweek", "entry", "members", before.alias("orders_before"), after.alias("orders_after"),
                    F.try_divide(after, before).alias("uplift")))


def member_profile(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """One row per customer with a trial or subscription, as things stood on ``as_of``.

    Columns: customer_id, trial_date, paid_periods, state (``paid``, ``trial`` or ``none`` on that
    day), member_until, orders (distinct completed order numbers), last_order_date and
    last_reminded.  Subscriptions, registrations and orders created later are left out.  Each
    table is reduced to one row per customer before they meet.
    """
    t, as_of = setup(spark, source, as_of)
    known = local_date_between(F.col("created_at"), None, as_of)
    trials = t.trial_registration.where(known)
    trial_ids = trials.select("trial_sub_id").distinct()
    start, end = local_date(F.col("start_date")), local_date(F.col("end_date"))
    paid, active = F.col("trial_sub_id").isNull(), F.col("status") == 1
    # 2 for a paid subscription that covers the day, 1 for a trial.
    covers = F.when(active & (start <= F.lit(as_of)) & (end >= F.lit(as_of)), F.when(paid, 2).otherwise(1))
    nothing = F.lit(None)
    subscriptions = (t.member_subscription.where(known).join(trial_ids, F.col("id") == F.col("trial_sub_id"), "left")
                     .select("customer_id", nothing.cast("date").alias("trial_date"),
                             (paid & active).cast("int").alias("paid_period"), covers.alias("state"),
                             F.when(active, end).alias("until")))
    registrations = trials.select(
        "customer_id", local_date(F.col("created_at")).alias("trial_date"), F.lit(0).alias("paid_period"),
        nothing.cast("int").alias("state"), nothing.cast("date").alias("until"))
    members = (subscriptions.unionByName(registrations).groupBy("customer_id")
               .agg(F.min("trial_date").alias("trial_date"), F.coalesce(F.sum("paid_period"), F.lit(0)).alias("paid_periods"),
                    F.max("state").alias("state"), F.max("until").alias("member_until")))
    orders = (t.shop_order.where(is_completed(F.col("status")) & known & F.col("customer_id").isNotNull())
              .groupBy(F.col("customer_id").alias("buyer"),
                       order_number(F.col("original_increment_id"), F.col("increment_id")).alias("order_no"))
              .agg(F.max("created_at").alias("last"))
              .groupBy("buyer").agg(F.count("order_no").alias("orders"), local_date(F.max("last")).alias("last_order_date")))
    reminders = t.renewal_reminder.where(local_date_between(F.col("popup_last_reminded_at"), None, as_of)).select(
        F.col("customer_id").alias("reminded"), local_date(F.col("popup_last_reminded_at")).alias("last_reminded"))
    return (members.join(orders, F.col("customer_id") == F.col("buyer"), "left")
            .join(reminders, F.col("customer_id") == F.col("reminded"), "left")
            .select("customer_id", "trial_date", "paid_periods",
                    F.when(F.col("state") == 2, "paid").when(F.col("state") == 1, "trial").otherwise("none").alias("state"),
                    "member_until", F.coalesce("orders", F.lit(0)).alias("orders"), "last_order_date", "last_reminded"))
