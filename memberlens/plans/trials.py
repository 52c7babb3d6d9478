"""Free-trial reports: sign-ups by week, platform, payment and source; daily trial,
expiry, renewal and reminder counts; renewal subscriptions and weekly conversion.

Plan notes: every report is one scan of ``trial_registration`` (plus ``member_subscription``
where subscriptions matter) with its date window folded into literals and stated on the
raw UTC instant, so Parquet skips row groups; distinct counts under several conditions
share one two-step aggregation; the trial-to-subscription pairing is an equi-join on the
customer against one row per customer (its smallest trial ids), not a theta join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import (
    iso_key, iso_key_padded, local_date, local_date_between, py_sunday_start, utc_date,
)
from memberlens.functions.labels import is_card, is_other_payment, payment_class
from memberlens.operators.aggregates import distinct_flag_counts
from memberlens.plans.common import days, setup
from memberlens.plans.kpi import renewal_subscriptions, trial_subscriptions
from memberlens.sources.tables import as_tables

LOOKBACK_DAYS = 49
#: Days within which a reminder can bring a purchase.
YIELD_DAYS = 30
DAY_MICROS = 24 * 3600 * 10**6


def rolling_week_start(as_of: date) -> date:
    """First day of the weekly reports' window: the Sunday on or before as_of - 49 days."""
    return py_sunday_start(as_of - days(LOOKBACK_DAYS))


def trial_joins_by_platform(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """Distinct trial customers per UTC ISO week (padded) and stored platform text.

    Rows are chosen by their local sign-up date (the Sunday-based seven-week window up
    to as_of), but grouped by the ISO week of the UTC instant.
    """
    t, as_of = setup(spark, source, as_of)
    rows = t.trial_registration.where(
        local_date_between(F.col("created_at"), rolling_week_start(as_of), as_of)
        & F.col("platform").isNotNull())
    return (rows.groupBy(iso_key_padded(utc_date(F.col("created_at"))).alias("iosyearweek"),
                         "platform")
            .agg(F.countDistinct("customer_id").alias("num")))


def trial_signups_card_vs_other(spark: SparkSession, source,
                                as_of: date | None = None) -> DataFrame:
    """Distinct trial customers per local ISO week: card ('FT_CC') versus other ('FT_NCC')."""
    t, as_of = setup(spark, source, as_of)
    pay = F.col("payment_method")
    metric = (F.when(is_card(pay), F.lit("FT_CC"))
              .when(is_other_payment(pay), F.lit("FT_NCC")))
    rows = (t.trial_registration
            .where(local_date_between(F.col("created_at"), rolling_week_start(as_of), as_of))
            .select(iso_key_padded(local_date(F.col("created_at"))).alias("iosyearweek"),
                    metric.alias("Metrics"), "customer_id")
            .where(F.col("Metrics").isNotNull()))
    return (rows.groupBy("iosyearweek", "Metrics")
            .agg(F.countDistinct("customer_id").alias("num")))


def trial_signups_by_source(spark: SparkSession, source) -> DataFrame:
    """Registrations (rows, not customers) per local ISO week and stored sign-up source."""
    t = as_tables(spark, source)
    return (t.trial_registration
            .groupBy(iso_key(local_date(F.col("created_at"))).alias("iosyearweek"),
                     "sign_up_source")
            .agg(F.count(F.lit(1)).alias("num")))


def trial_joins_daily(spark: SparkSession, source) -> DataFrame:
    """Distinct trial customers per local day: total, iOS, Android, card, other payment."""
    t = as_tables(spark, source)
    rows = t.trial_registration.where(F.col("created_at").isNotNull()).select(
        local_date(F.col("created_at")).alias("local_date"), "customer_id", "platform",
        "payment_method")
    return distinct_flag_counts(rows, ["local_date"], "customer_id", {
        "trials": F.lit(True),
        "ios": F.col("platform") == "mobile-ios",
        "android": F.col("platform") == "mobile-android",
        "card": is_card(F.col("payment_method")),
        "other_payment": is_other_payment(F.col("payment_method")),
    })


def trial_expirations_daily(spark: SparkSession, source) -> DataFrame:
    """Trial subscriptions ending per local day: all, card-paid and other-paid customers."""
    t = as_tables(spark, source)
    subs = trial_subscriptions(t).where(F.col("end_date").isNotNull()).select(
        local_date(F.col("end_date")).alias("end_local_date"), "customer_id", "card", "other")
    return distinct_flag_counts(subs, ["end_local_date"], "customer_id", {
        "expired": F.lit(True),
        "expired_card": F.col("card"),
        "expired_other": F.col("other"),
    })


def renewal_subscription_ids(spark: SparkSession, source) -> DataFrame:
    """Subscriptions taken after one of the customer's trials that are not trials."""
    t = as_tables(spark, source)
    return renewal_subscriptions(t).select("id", "customer_id", "status", "created_at")


def renewals_daily(spark: SparkSession, source) -> DataFrame:
    """Customers taking a paid (status 1) renewal subscription, per local purchase day."""
    t = as_tables(spark, source)
    subs = (renewal_subscriptions(t)
            .where((F.col("status") == 1) & F.col("created_at").isNotNull())
            .select(local_date(F.col("created_at")).alias("local_date"), "customer_id",
                    "card", "other"))
    return distinct_flag_counts(subs, ["local_date"], "customer_id", {
        "renewals": F.lit(True),
        "card": F.col("card"),
        "other": F.col("other"),
    })


def reminders_daily(spark: SparkSession, source) -> DataFrame:
    """Members reminded per local day, and members reminded on or before that day.

    The running count sums, per day, the customers whose earliest reminder day it is;
    the running sum runs over one row per day, never over customers.
    """
    t = as_tables(spark, source)
    rows = t.renewal_reminder.where(F.col("popup_last_reminded_at").isNotNull()).select(
        "customer_id", local_date(F.col("popup_last_reminded_at")).alias("local_date"))
    daily = rows.groupBy("local_date").agg(F.countDistinct("customer_id").alias("reminded"))
    firsts = (rows.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("local_date").alias("local_date"))
              .groupBy("local_date").agg(F.count(F.lit(1)).alias("new_customers")))
    running = Window.orderBy("local_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(firsts, "local_date", "left")
            .select("local_date", "reminded",
                    F.sum(F.coalesce(F.col("new_customers"), F.lit(0))).over(running)
                    .cast("bigint").alias("cumulative")))


def trial_conversion_weekly(spark: SparkSession, source) -> DataFrame:
    """Share of trial customers per sign-up week (padded ISO) and payment class who took
    a paid renewal subscription at any time."""
    t = as_tables(spark, source)
    converted = (renewal_subscriptions(t).where(F.col("status") == 1)
                 .select(F.col("customer_id").alias("conv_customer")).distinct())
    regs = t.trial_registration.select(
        iso_key_padded(local_date(F.col("created_at"))).alias("week"),
        payment_class(F.col("payment_method")).alias("pay"), "customer_id")
    joined = regs.join(converted, F.col("customer_id") == F.col("conv_customer"), "left")
    counts = distinct_flag_counts(joined, ["week", "pay"], "customer_id", {
        "trials": F.lit(True),
        "converted": F.col("conv_customer").isNotNull(),
    })
    return counts.select("week", "pay", "trials", "converted",
                         (F.col("converted") / F.col("trials")).alias("rate"))


CONVERSION_WINDOWS = (7, 30)


def reminder_renewal_conversion(spark: SparkSession, source) -> DataFrame:
    """Members shown the renewal reminder, and how many took a paid renewal soon after.

    Per ISO week (padded key) of a member's last reminder day: members reminded, members
    whose first paid (status 1) renewal subscription on or after that day came within 7
    and within 30 local days, and those counts as shares of the reminded.  Renewals are
    the subscriptions taken after one of the customer's trials that are not trials
    themselves (with the NOT IN null rule of the daily sheet).

    Each reminded member is one row (its latest reminder day) joined on the customer to
    its renewals, so the work is linear in the renewals; the gap to the first renewal is
    a grouped minimum per member.
    """
    t = as_tables(spark, source)
    reminded = (t.renewal_reminder
                .where(F.col("customer_id").isNotNull()
                       & F.col("popup_last_reminded_at").isNotNull())
                .groupBy(F.col("customer_id").alias("r_customer"))
                .agg(F.max(local_date(F.col("popup_last_reminded_at"))).alias("reminder_day")))
    renewals = (renewal_subscriptions(t)
                .where((F.col("status") == 1) & F.col("created_at").isNotNull())
                .select("customer_id", local_date(F.col("created_at")).alias("renewal_day")))
    gap = F.datediff(F.col("renewal_day"), F.col("reminder_day"))
    per_member = (reminded.join(renewals, F.col("r_customer") == F.col("customer_id"), "left")
                  .groupBy("r_customer", "reminder_day")
                  .agg(F.min(F.when(gap >= 0, gap)).alias("gap")))
    counts = [F.count(F.when(F.col("gap") <= n, 1)).alias(f"renewed_{n}d")
              for n in CONVERSION_WINDOWS]
    per_week = (per_member.groupBy(iso_key_padded(F.col("reminder_day")).alias("iosyearweek"))
                .agg(F.count(F.lit(1)).alias("reminded"), *counts))
    return per_week.select(
        "iosyearweek", "reminded", *[f"renewed_{n}d" for n in CONVERSION_WINDOWS],
        *[(F.col(f"renewed_{n}d") / F.col("reminded")).alias(f"share_{n}d")
          for n in CONVERSION_WINDOWS])


def reminder_yield(spark: SparkSession, source) -> DataFrame:
    """The share of first, second and further renewal reminders that bring a paid subscription.

    Reminders are numbered from a member's latest purchase on.  One brings a purchase if
    the member buys within ``YIELD_DAYS`` days and before being reminded again.  Reminders too recent to
    tell are numbered but not counted.  Columns: reminder_no, reminders, purchases, rate.

    Reminders and purchases of a customer are read as one sequence, a purchase before a reminder of
    the same time, so that a reminder brings a purchase exactly if the next event is one in time.
    """
    t = as_tables(spark, source)
    trial_ids = t.trial_registration.where(F.col("trial_sub_id").isNotNull()).select("trial_sub_id").distinct()
    last_seen = F.unix_micros(F.max("created_at"))
    settled = t.member_subscription.agg((last_seen - YIELD_DAYS * DAY_MICROS).alias("v")).first().v
    purchases = (t.member_subscription.where(F.col("status") == 1)
                 .join(trial_ids, F.col("id") == F.col("trial_sub_id"), "left_anti")
                 .select("customer_id", F.unix_micros("created_at").alias("at"), F.lit(0).alias("reminder"), "id"))
    reminders = (t.reminder_log.where(F.col("reminded_at").isNotNull()).dropDuplicates(["id"])
                 .select("customer_id", F.unix_micros("reminded_at").alias("at"), F.lit(1).alias("reminder"), "id"))
    in_order = Window.partitionBy("customer_id").orderBy("at", "reminder", "id")
    events = (purchases.unionByName(reminders)
              .withColumn("bought", F.sum(1 - F.col("reminder")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next", F.lead(F.struct("at", "reminder")).over(in_order)))
    since = Window.partitionBy("customer_id", "bought").orderBy("at", "reminder", "id").rowsBetween(Window.unboundedPreceding, 0)
    brings = (F.col("next.reminder") == 0) & (F.col("next.at") - F.col("at") <= YIELD_DAYS * DAY_MICROS)
    return (events.withColumn("reminder_no", F.sum("reminder").over(since))
            .where((F.col("reminder") == 1) & (F.col("at") <= F.lit(settled)))
            .groupBy("reminder_no")
            .agg(F.count(F.lit(1)).alias("reminders"), F.count(F.when(brings, 1)).alias("purchases"))
            .withColumn("rate", F.col("purchases") / F.col("reminders")))
