"""Subscription periods: weekly retention cohorts of trial customers, active days,
first subscriptions and continuous membership spells.

Plan notes:

* "registration t pairs with subscription s when t.trial_sub_id <= s.id" is an
  equi-join on the customer against the customer's smallest trial id, never a theta join;
* a customer's earliest subscription is a grouped minimum of (start, id, ...) structs,
  so partial aggregation keeps a customer with many rows from landing in one task;
* retention needs the weeks a customer was active, not the days, so each status-1
  period is expanded to the Mondays of the weeks it touches (about a seventh of the
  day rows), gathered per customer as a set (at most one entry per week), and the
  per-week and per-cohort customer counts are sums over the small (cohort, week) table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date, monday_start
from memberlens.functions.labels import is_card, is_other_payment
from memberlens.operators.intervals import merge_date_ranges
from memberlens.plans.common import setup
from memberlens.sources.tables import ShopTables, as_tables

COHORT_TRIAL_DAYS = 60
PAYMENT_FILTERS = {
    "card": lambda pay: is_card(pay),
    "noncard": lambda pay: is_other_payment(pay),
    "all": lambda pay: F.lit(True),
}


def _week_mondays(first: Column, last: Column) -> Column:
    """Mondays of the weeks touched by [first, last]; null (no rows) when first > last."""
    return F.when(first <= last, F.sequence(monday_start(first), monday_start(last),
                                            F.expr("interval 7 days")))


def trial_cohort(t: ShopTables, payment: str, today_utc: date) -> DataFrame:
    """Weekly retention cohorts of trial customers whose first subscription lasted
    exactly 60 local days, among registrations of the given payment class.

    One grouped aggregate per customer gives both the first subscription (smallest
    start, then id) and the set of Mondays of weeks touched by its active subscriptions
    (up to ``today_utc``); the set is built map-side, so a customer costs at most its
    number of distinct weeks.  A customer's cohort is its first week.  Cohort sizes and
    customers per week are sums over the small (first week, week) table.
    """
    regs = t.trial_registration.where(PAYMENT_FILTERS[payment](F.col("payment_method"))
                                      & F.col("customer_id").isNotNull())
    firsts = regs.groupBy(F.col("customer_id").alias("r_customer")).agg(
        F.min("trial_sub_id").alias("min_trial_id"))
    # Both sides grow with the customers, so neither is broadcast, however well its files compress.
    paired = (t.member_subscription
              .join(firsts.hint("merge"), F.col("customer_id") == F.col("r_customer"))
              .where(F.col("id") >= F.col("min_trial_id")))
    start = local_date(F.col("start_date"))
    # least() passes over nulls, but a subscription without an end covers no days.
    stop = F.when(F.col("end_date").isNotNull(), F.least(local_date(F.col("end_date")), F.lit(today_utc)))
    active_weeks = F.when(F.col("status") == 1, _week_mondays(start, stop))
    per_sub = paired.select(
        "customer_id",
        F.struct(F.col("start_date").isNull().alias("no_start"), "start_date", "id",
                 "end_date").alias("sub"),
        F.explode_outer(active_weeks).alias("in_week"))
    per_customer = per_sub.groupBy("customer_id").agg(
        F.min("sub").alias("f"), F.collect_set("in_week").alias("weeks"))
    length = F.datediff(local_date(F.col("f.end_date")), local_date(F.col("f.start_date")))
    cohort = (per_customer.where((length == COHORT_TRIAL_DAYS) & (F.size("weeks") > 0))
              .select(F.array_min("weeks").alias("first_week"),
                      F.explode("weeks").alias("in_week")))
    retention = cohort.groupBy("first_week", "in_week").agg(
        F.count(F.lit(1)).alias("retention"))
    in_week = F.sum("retention").over(Window.partitionBy("in_week"))
    first_size = F.max(F.when(F.col("in_week") == F.col("first_week"), F.col("retention"))) \
        .over(Window.partitionBy("first_week"))
    return (retention
            .select("first_week", "in_week", "retention",
                    in_week.alias("customer_in_week"),
                    first_size.alias("customer_in_first_week"))
            .select("first_week", "in_week", "customer_in_week",
                    (F.datediff("in_week", "first_week") / 7).cast("bigint").alias("week_number"),
                    "retention",
                    (F.col("retention") / F.col("customer_in_week") * 100).alias("grow_up_percent"),
                    "customer_in_first_week",
                    (F.col("retention") / F.col("customer_in_first_week") * 100)
                    .alias("retention_percent")))


def trial_cohort_card(spark: SparkSession, source, as_of: date | None = None,
                      today_utc: date | None = None) -> DataFrame:
    """Retention cohorts of card-paying trial customers."""
    t, as_of = setup(spark, source, as_of)
    return trial_cohort(t, "card", today_utc or as_of)


def trial_cohort_noncard(spark: SparkSession, source, as_of: date | None = None,
                         today_utc: date | None = None) -> DataFrame:
    """Retention cohorts of trial customers paying by other means."""
    t, as_of = setup(spark, source, as_of)
    return trial_cohort(t, "noncard", today_utc or as_of)


def trial_cohort_all(spark: SparkSession, source, as_of: date | None = None,
                     today_utc: date | None = None) -> DataFrame:
    """Retention cohorts of all trial customers, whatever (or whether) they paid."""
    t, as_of = setup(spark, source, as_of)
    return trial_cohort(t, "all", today_utc or as_of)


def member_active_days(spark: SparkSession, source) -> DataFrame:
    """One row per active (status 1) subscription and local day it covers."""
    t = as_tables(spark, source)
    start = local_date(F.col("start_date"))
    end = local_date(F.col("end_date"))
    return (t.member_subscription.where(F.col("status") == 1)
            .select("id", "customer_id",
                    F.explode(F.when(start <= end, F.sequence(start, end))).alias("active_date")))


def customer_first_subscription(spark: SparkSession, source) -> DataFrame:
    """Each customer's earliest subscription (ties and null starts: smallest id last
    resort) and its length in local days."""
    t = as_tables(spark, source)
    first = (t.member_subscription.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.min(F.struct(F.col("start_date").isNull().alias("no_start"),
                                 "start_date", "id", "end_date", "status")).alias("f")))
    return first.select(
        "customer_id", F.col("f.id").alias("id"), F.col("f.start_date").alias("start_date"),
        F.col("f.end_date").alias("end_date"),
        F.datediff(local_date(F.col("f.end_date")), local_date(F.col("f.start_date")))
        .cast("int").alias("days"),
        F.col("f.status").alias("status"))


def membership_spells(spark: SparkSession, source) -> DataFrame:
    """Continuous membership spells per customer from active subscriptions."""
    t = as_tables(spark, source)
    ranges = (t.member_subscription.where(F.col("status") == 1)
              .select("customer_id",
                      local_date(F.col("start_date")).alias("s"),
                      local_date(F.col("end_date")).alias("e")))
    return merge_date_ranges(ranges, "customer_id", "s", "e").select(
        "customer_id", "spell_start", "spell_end", "subscriptions",
        F.col("days").cast("int").alias("days"))


def membership_survival(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """How long members stay: the share still there after each length of membership.

    Memberships are the continuous spells begun on or before ``as_of``.  Those that still run are
    counted for as long as they were seen (Kaplan-Meier estimate).  ``entry`` tells spells that
    begin with a trial from paid ones.  Columns: entry, day, at_risk, ended, staying; one row for
    each length at which a membership ended.
    """
    t, as_of = setup(spark, source, as_of)
    trials = t.trial_registration.select("trial_sub_id").distinct()
    start, end = local_date(F.col("start_date")), local_date(F.col("end_date"))
    begun_by_trial = (t.member_subscription.where((F.col("status") == 1) & (start <= end))
                      .join(trials, F.col("id") == F.col("trial_sub_id"), "left_semi")
                      .select(F.col("customer_id").alias("trial_customer"), start.alias("trial_start")).distinct())
    spells = membership_spells(spark, t).where(F.col("spell_start") <= F.lit(as_of))
    ended = F.col("spell_end") < F.lit(as_of)
    length = F.when(ended, F.col("days")).otherwise(F.datediff(F.lit(as_of), "spell_start") + 1)
    by_length = (spells.join(begun_by_trial, F.col("customer_id").eqNullSafe(F.col("trial_customer"))
                             & (F.col("spell_start") == F.col("trial_start")), "left")
                 .groupBy(F.when(F.col("trial_start").isNotNull(), "trial").otherwise("paid").alias("entry"), length.alias("day"))
                 .agg(F.count(F.lit(1)).alias("spells"), F.sum(ended.cast("long")).alias("ended")))
    # One row for each length in days, so an entry's lengths fit one task.
    longer = Window.partitionBy("entry").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("entry").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (by_length.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
            .select("entry", "day", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("staying")))
