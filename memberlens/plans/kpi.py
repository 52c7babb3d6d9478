"""The daily membership sheet: 34 tagged metrics and their text form.

"today" is the reporting day (local date) and "yesterday" the day before.  Every metric
group is built for a whole range of reporting days at once and returns
``(report_date, Metrics, num)`` rows; the one-day sheet is the range of one day, and a
backfill of many days is one plan, not one plan per day (each source table is scanned
once for the range).  Metrics differ in what they give on an empty day: some always give
a row (0, or null), some give no row at all.

Plan notes:

* day windows are folded into literals and stated on the raw UTC instant as well, so
  Parquet skips row groups;
* per-day metrics are grouped by day; cumulative ones ("up to yesterday", "in the last
  60 days") reduce each customer to one date and count those dates against the days
  with a sweep (``operators.sweep``), never joining customers to days;
* a group with both a per-day and a cumulative count (expirations, renewals,
  reminders) reads its table once: one per-customer aggregate holds the earliest day
  and the days of the range, and one generator feeds both counts (``key_day_events``),
  so the shuffle below it is reused; all express-delivery metrics come from one
  per-day aggregate (``express_delivery_range``);
* several distinct counts over one table share one two-step aggregation
  (``distinct_flag_counts``); "subscription id NOT IN trial ids" keeps its null rule
  through ``null_aware_anti_join``; the warehouse dimension is broadcast after a size
  check, everything else shuffles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date, local_date_between, local_ts
from memberlens.functions.labels import (
    EXPRESS_PLAN, is_card, is_listed_active, is_other_payment,
)
from memberlens.operators.aggregates import distinct_flag_counts, union_all
from memberlens.operators.joins import null_aware_anti_join
from memberlens.operators.sweep import count_by_day, day_grid
from memberlens.plans.common import days, setup
from memberlens.sources.tables import ShopTables

# Exact package names counted by the per-package member metrics, with their labels.
PACKAGE_METRICS = [
    ("B21_Mo1", "Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Tháng)"),
    ("B22_Mo3", "Dịch Vụ Hội Viên Giao Nhanh (Gói 3 Tháng)"),
    ("B23_Mo6", "Dịch Vụ Hội Viên Giao Nhanh (Gói 6 Tháng)"),
    ("B24_Y1", "Dịch Vụ Hội Viên Giao Nhanh (Gói 1 Năm)"),
]

# Warehouse-code groups of the per-region on-time delivery metrics.
REGION_METRICS = [
    ("E1_SGN", ("SGN", "VLN")),
    ("E2_HN", ("HN", "BFHN")),
    ("E3_DN", ("DN",)),
    ("E4_CT", ("CT",)),
    ("E5_HP", ("HP",)),
    ("E6_NT", ("NT",)),
]

IN_STOCK = "instock"
TRIAL_WINDOW_DAYS = 60


def _per_day(counts: DataFrame, day_col: str, lag: int, labels: dict[str, str],
             grid: DataFrame, fill: bool = True) -> DataFrame:
    """Turn per-day count columns into (report_date, Metrics, num) rows.

    ``counts`` has one row per ``day_col`` value and one column per metric (named by the
    keys of ``labels``); a reporting day reads the counts of ``day_col = day - lag``.
    With ``fill`` every (day, metric) of ``grid`` gets a row, 0 when the day had none.
    """
    rows = counts.select(
        F.date_add(F.col(day_col), lag).alias("report_date"),
        F.inline(F.array(*[F.struct(F.lit(label).alias("Metrics"),
                                    F.col(column).cast("double").alias("num"))
                           for column, label in labels.items()])))
    if not fill:
        return rows
    wanted = grid.where(F.col("Metrics").isin(*labels.values()))
    return (wanted.join(rows, ["report_date", "Metrics"], "left")
            .select("report_date", "Metrics", F.coalesce(F.col("num"), F.lit(0.0)).alias("num")))


def _events(df: DataFrame, key: str, dates: dict[str, Column]) -> DataFrame:
    """One (Metrics, key_date) event per key and metric: the aggregate date given."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[expr.alias(f"_d{i}") for i, expr in enumerate(dates.values())])
    return per_key.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("Metrics"), F.col(f"_d{i}").alias("key_date"))
        for i, label in enumerate(dates)])))


# ---- trial registrations ---------------------------------------------------------------

def trial_joins_yesterday_range(t: ShopTables, first: date, last: date) -> DataFrame:
    labels = {"a0": "A0_Free trial join (daily)", "a1": "A1_Free trial join (daily) IOS",
              "a2": "A2_Free trial join (daily) Android"}
    trials = (t.trial_registration
              .where(local_date_between(F.col("created_at"), first - days(1), last - days(1)))
              .select(local_date(F.col("created_at")).alias("day"), "customer_id", "platform"))
    counts = distinct_flag_counts(trials, ["day"], "customer_id", {
        "a0": F.lit(True),
        "a1": F.col("platform") == "mobile-ios",
        "a2": F.col("platform") == "mobile-android",
    })
    return _per_day(counts, "day", 1, labels, day_grid(t.spark, first, last, labels.values()))


def trials_last_60_days_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Customers with a registration on or after day - 60 (no upper bound): each
    customer's latest registration date, per payment class, counted against the days."""
    labels = ["B10_Free trial 60D", "B11_CC", "B12_NCC"]
    regs = t.trial_registration.where(
        local_date_between(F.col("created_at"), first - days(TRIAL_WINDOW_DAYS), None)
    ).select("customer_id", local_date(F.col("created_at")).alias("day"), "payment_method")
    events = _events(regs, "customer_id", {
        labels[0]: F.max("day"),
        labels[1]: F.max(F.when(is_card(F.col("payment_method")), F.col("day"))),
        labels[2]: F.max(F.when(is_other_payment(F.col("payment_method")), F.col("day"))),
    })
    return count_by_day(events, day_grid(t.spark, first, last, labels), ">=", -TRIAL_WINDOW_DAYS)


# ---- membership snapshot ---------------------------------------------------------------

def active_members_today_range(t: ShopTables, first: date, last: date) -> DataFrame:
    labels = {"b0": "B0_Active members (current)"}
    listed = t.member_snapshot.where(F.col("date").between(F.lit(first), F.lit(last))
                                     & is_listed_active(F.col("type")))
    counts = listed.groupBy("date").agg(F.countDistinct("customer_id").alias("b0"))
    return _per_day(counts, "date", 0, labels, day_grid(t.spark, first, last, labels.values()))


def package_members_yesterday_range(t: ShopTables, first: date, last: date) -> DataFrame:
    names = [name for _, name in PACKAGE_METRICS]
    label = F.lit(None).cast("string")
    for metric, name in reversed(PACKAGE_METRICS):
        label = F.when(F.col("product_name") == F.lit(name), F.lit(metric)).otherwise(label)
    listed = t.member_snapshot.where(
        F.col("date").between(F.lit(first - days(1)), F.lit(last - days(1)))
        & is_listed_active(F.col("type")) & F.col("product_name").isin(*names))
    return (listed.groupBy("date", "product_name")
            .agg(F.countDistinct("customer_id").cast("double").alias("num"))
            .select(F.date_add(F.col("date"), 1).alias("report_date"),
                    label.alias("Metrics"), "num"))


# ---- express deliveries ----------------------------------------------------------------

def express_deliveries(t: ShopTables, delivered_in: Column,
                       in_stock_same_region: bool = False) -> DataFrame:
    """Express order deliveries with their warehouse code, on-time flag and region flag.

    Orders: shipping plan 3, not virtual (0 or null), with a real processing warehouse.
    Deliveries: rows of ``delivery_order`` meeting ``delivered_in``.  The deadline is the
    local commitment time (express orders never read the shipping text); rows without
    one are dropped.  ``in_region`` marks in-stock orders shipped within the warehouse's
    own region (the warehouse must exist); ``in_stock_same_region`` keeps only those.
    Columns: increment_id, code, data_date, ontime, in_region.
    """
    orders = t.shop_order.where(
        (F.col("shipping_plan_id") == EXPRESS_PLAN)
        & (F.col("is_virtual").isNull() | (F.col("is_virtual") == 0))
        & F.col("processing_warehouse_id").isNotNull()
        & (F.col("processing_warehouse_id") != 0)
        & F.col("delivery_commitment_time").isNotNull()
    ).select("entity_id", "increment_id", "processing_warehouse_id", "shipping_region_id",
             "order_type", "delivery_commitment_time")
    deliveries = (t.delivery_order.where(F.col("actual_delivery").isNotNull() & delivered_in)
                  .select("order_id", "actual_delivery"))
    warehouses = t.warehouse_dim.select(F.col("id").alias("wh_id"), "code",
                                                      "region_id")
    pairs = (orders.join(deliveries, orders["entity_id"] == deliveries["order_id"])
             .join(warehouses, F.col("processing_warehouse_id") == F.col("wh_id"), "left"))
    delivered = local_ts(F.col("actual_delivery"))
    deadline = local_ts(F.col("delivery_commitment_time"))
    in_region = F.coalesce((F.col("order_type") == IN_STOCK)
                           & (F.col("shipping_region_id") == F.col("region_id")), F.lit(False))
    rows = pairs.select(
        "increment_id", "code",
        F.to_date(delivered).alias("data_date"),
        F.when(delivered <= deadline, 1).otherwise(0).alias("ontime"),
        in_region.alias("in_region"),
    )
    return rows.where(F.col("in_region")) if in_stock_same_region else rows


def _express_orders(t: ShopTables, first: date, last: date) -> DataFrame:
    """Distinct (day, code, ontime, order) of express deliveries for the sheet's days,
    with whether any of them was an in-region delivery."""
    return (express_deliveries(t, _delivered_between(first, last))
            .groupBy("data_date", "code", "ontime", "increment_id")
            .agg(F.max("in_region").alias("in_region")))


def _delivered_between(first: date, last: date) -> Column:
    return local_date_between(F.col("actual_delivery"), first - days(1), last - days(1))


SHARE_METRIC = "D_Percentage on-time (daily)"
DELIVERIES_METRIC = "E0_deliveries (daily)"
DELIVERED_METRIC = "E0.1_ordered (daily)"
ONTIME_METRICS = [SHARE_METRIC, DELIVERIES_METRIC] + [m for m, _ in REGION_METRICS]


def express_delivery_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Every express-delivery metric of the sheet, from one pass over the deliveries.

    Orders are counted once per (day, code, on-time flag).  The on-time metrics read
    in-region deliveries only and the delivered count reads all of them; both keep only
    warehouse codes having at least one on-time order that day.  One aggregate per
    (day, code) carries the counts of both readings and one per day turns them into the
    metrics, so the order/delivery join runs once whatever the sheet asks for.  The
    deliveries totals always give a row (null on a day without any); the share and the
    region totals give none then.
    """
    ontime = F.col("ontime") == 1
    in_region = F.col("in_region")
    per_code = _express_orders(t, first, last).groupBy("data_date", "code").agg(
        F.sum(F.when(ontime & in_region, 1)).alias("on_time_r"),
        F.sum(F.when(in_region, 1)).alias("total_r"),
        F.sum(F.when(ontime, 1)).alias("on_time_a"),
        F.count(F.lit(1)).alias("total_a"))
    region_codes = F.col("on_time_r").isNotNull()
    all_codes = F.col("on_time_a").isNotNull()
    per_day = per_code.groupBy(F.date_add(F.col("data_date"), 1).alias("report_date")).agg(
        F.sum(F.when(region_codes, F.col("on_time_r"))).alias("on_time"),
        F.sum(F.when(region_codes, F.col("total_r"))).alias("total"),
        F.sum(F.when(all_codes, F.col("total_a"))).alias("delivered"),
        *[F.sum(F.when(region_codes & F.col("code").isin(*group), F.col("total_r"))).alias(metric)
          for metric, group in REGION_METRICS])
    report_days = t.spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    values = report_days.join(per_day, "report_date", "left")
    metrics = [
        (SHARE_METRIC, F.round(F.lit(100.0) * F.col("on_time") / F.col("total"), 2), False),
        (DELIVERIES_METRIC, F.col("total"), True),
        *[(metric, F.col(metric), False) for metric, _ in REGION_METRICS],
        (DELIVERED_METRIC, F.col("delivered"), True),
    ]
    rows = values.select("report_date", F.inline(F.array(*[
        F.struct(F.lit(label).alias("Metrics"), value.cast("double").alias("num"),
                 F.lit(always).alias("always"))
        for label, value, always in metrics])))
    return rows.where(F.col("always") | F.col("num").isNotNull()).select(
        "report_date", "Metrics", "num")


def ontime_express_yesterday_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Yesterday's on-time share of in-stock express orders delivered within their
    region, the number of such orders and the number per warehouse group."""
    return express_delivery_range(t, first, last).where(F.col("Metrics").isin(*ONTIME_METRICS))


def express_delivered_yesterday_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Express orders delivered yesterday in warehouses having at least one on-time
    express delivery that day."""
    return express_delivery_range(t, first, last).where(F.col("Metrics") == DELIVERED_METRIC)


# ---- trial subscriptions: expirations and renewals -------------------------------------

def trial_payment_flags(t: ShopTables) -> DataFrame:
    """Per trial subscription id: whether a card and whether another payment registered it."""
    return (t.trial_registration.where(F.col("trial_sub_id").isNotNull())
            .groupBy("trial_sub_id")
            .agg(F.max(is_card(F.col("payment_method"))).alias("card"),
                 F.max(is_other_payment(F.col("payment_method"))).alias("other")))


def trial_subscriptions(t: ShopTables) -> DataFrame:
    """Subscriptions that are free trials, with the payment flags of their registrations."""
    flags = trial_payment_flags(t)
    return t.member_subscription.join(flags, F.col("id") == F.col("trial_sub_id"))


def renewal_subscriptions(t: ShopTables) -> DataFrame:
    """Subscriptions taken after one of the customer's trials that are not trials.

    A subscription s pairs with a registration t of the same customer when
    ``t.trial_sub_id <= s.id``; that is, when ``s.id`` is at least the customer's
    smallest trial id, so the pairing is an equi-join on customer against one row per
    customer.  Flags ``card`` / ``other`` tell whether a pairing registration paid by
    card / by another method.  Ids equal to any trial id are removed with SQL NOT IN
    semantics (one null trial id removes every row).
    """
    firsts = (t.trial_registration.where(F.col("customer_id").isNotNull())
              .groupBy(F.col("customer_id").alias("t_customer_id"))
              .agg(F.min("trial_sub_id").alias("any_min"),
                   F.min(F.when(is_card(F.col("payment_method")), F.col("trial_sub_id")))
                   .alias("card_min"),
                   F.min(F.when(is_other_payment(F.col("payment_method")), F.col("trial_sub_id")))
                   .alias("other_min")))
    subs = t.member_subscription.join(firsts, F.col("customer_id") == F.col("t_customer_id"))
    subs = subs.where(F.col("id") >= F.col("any_min")).select(
        "id", "customer_id", "start_date", "end_date", "created_at", "status",
        F.coalesce(F.col("id") >= F.col("card_min"), F.lit(False)).alias("card"),
        F.coalesce(F.col("id") >= F.col("other_min"), F.lit(False)).alias("other"))
    return null_aware_anti_join(subs, t.trial_registration, "id", "trial_sub_id")


def _flag_days(name: str):
    """Days of a (day, flags) set whose flag ``name`` holds."""
    return lambda x: x[name]


def _event(kind: str, label: str):
    return lambda day: F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("Metrics"),
                                day.alias("key_date"))


def key_day_events(df: DataFrame, key: str, day: str, flags: dict[str, Column],
                   daily_from: date, daily_to: date, daily_labels: dict[str, str],
                   total_labels: dict[str, str]) -> DataFrame:
    """One pass over ``df`` for a metric group counting keys per day and keys up to a
    day: ``kind`` ('daily' or 'total'), ``Metrics``, ``key_date`` rows.

    Per key, one grouped aggregate keeps the earliest day meeting each flag (a 'total'
    row per key and flag) and the set of (day, flags) on days in [daily_from, daily_to]
    (a 'daily' row per key, flag and distinct such day).  ``daily_labels`` and
    ``total_labels`` map flag names to metric labels.  Both readings come out of one
    generator, whose output the filters on ``kind`` cannot pass, so the daily and the
    total counts share one scan and one shuffle.  The set is built map-side and holds a
    few entries per day of the range, however many rows a key has.  Null keys, null days
    and null flags (taken as false) count nowhere.
    """
    d = F.col(day)
    conds = {name: F.coalesce(c, F.lit(False)) for name, c in flags.items()}
    in_window = d.between(F.lit(daily_from), F.lit(daily_to))
    per_key = df.where(F.col(key).isNotNull() & d.isNotNull()).groupBy(key).agg(
        *[F.min(F.when(c, d)).alias(f"_first_{name}") for name, c in conds.items()],
        F.collect_set(F.when(in_window, F.struct(
            d.alias("d"), *[c.alias(name) for name, c in conds.items()]))).alias("_days"))
    daily = [F.transform(F.array_distinct(F.transform(F.filter("_days", _flag_days(name)),
                                                      lambda x: x["d"])),
                         _event("daily", label))
             for name, label in daily_labels.items()]
    totals = F.array(*[_event("total", label)(F.col(f"_first_{name}"))
                       for name, label in total_labels.items()])
    return per_key.select(F.inline(F.concat(*daily, totals)))


def _daily_rows(events: DataFrame, lag: int) -> DataFrame:
    """Keys per (report day, metric) from the 'daily' events; no row when none."""
    return (events.where(F.col("kind") == "daily")
            .groupBy(F.date_add(F.col("key_date"), lag).alias("report_date"), "Metrics")
            .agg(F.count(F.lit(1)).cast("double").alias("num")))


def _filled(rows: DataFrame, grid: DataFrame) -> DataFrame:
    """``rows`` on every (report_date, Metrics) of ``grid``, 0 where missing."""
    return (grid.join(rows, ["report_date", "Metrics"], "left")
            .select("report_date", "Metrics", F.coalesce(F.col("num"), F.lit(0.0)).alias("num")))


def _total_rows(events: DataFrame, grid: DataFrame, op: str, offset: int) -> DataFrame:
    return count_by_day(events.where(F.col("kind") == "total").select("Metrics", "key_date"),
                        grid, op, offset)


def _payment_flags() -> dict[str, Column]:
    return {"all": F.lit(True), "card": F.col("card"), "other": F.col("other")}


def trial_expirations_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Trial subscriptions ending yesterday (no row when none) and before today (always)."""
    subs = trial_subscriptions(t).select(
        "customer_id", local_date(F.col("end_date")).alias("end_day"), "card", "other")
    daily = {"all": "F1.0_expiration (daily)", "card": "F1.1_expiration_CC (daily)",
             "other": "F1.2_expiration_NCC (daily)"}
    totals = {"all": "F3.0_expiration (total)", "card": "F3.1_expiration_CC (total)",
              "other": "F3.2_expiration_NCC (total)"}
    events = key_day_events(subs, "customer_id", "end_day", _payment_flags(),
                            first - days(1), last - days(1), daily, totals)
    total_rows = _total_rows(events, day_grid(t.spark, first, last, totals.values()), "<", 0)
    return _daily_rows(events, 1).unionByName(total_rows)


def trial_renewals_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Paid renewals bought yesterday and before today, by the payment of the trial."""
    subs = (renewal_subscriptions(t).where(F.col("status") == 1)
            .select("customer_id", local_date(F.col("created_at")).alias("day"),
                    "card", "other"))
    daily = {"all": "F2.0_renewal (daily)", "card": "F2.1_renewal_CC (daily)",
             "other": "F2.2_renewal_NCC (daily)"}
    totals = {"all": "F4.0_renewal (total)", "card": "F4.1_renewal_CC",
              "other": "F4.2_renewal_NCC"}
    events = key_day_events(subs, "customer_id", "day", _payment_flags(),
                            first - days(1), last - days(1), daily, totals)
    daily_rows = _filled(_daily_rows(events, 1),
                         day_grid(t.spark, first, last, daily.values()))
    daily_rows = daily_rows.where((F.col("Metrics") != daily["all"]) | (F.col("num") > 0))
    total_rows = _total_rows(events, day_grid(t.spark, first, last, totals.values()), "<", 0)
    return daily_rows.unionByName(total_rows)


# ---- reminders -------------------------------------------------------------------------

def renewal_reminders_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """Members reminded yesterday, and members reminded on or before yesterday."""
    reminded = t.renewal_reminder.where(
        local_date_between(F.col("popup_last_reminded_at"), None, last - days(1))
    ).select("customer_id", local_date(F.col("popup_last_reminded_at")).alias("day"))
    daily = {"all": "G1.0_Remind_Daily"}
    totals = {"all": "G1.1_Remind_Total"}
    events = key_day_events(reminded, "customer_id", "day", {"all": F.lit(True)},
                            first - days(1), last - days(1), daily, totals)
    daily_rows = _filled(_daily_rows(events, 1),
                         day_grid(t.spark, first, last, daily.values()))
    total_rows = _total_rows(events, day_grid(t.spark, first, last, totals.values()), "<=", -1)
    return daily_rows.unionByName(total_rows)


METRIC_GROUPS = [
    trial_joins_yesterday_range,
    active_members_today_range,
    trials_last_60_days_range,
    package_members_yesterday_range,
    express_delivery_range,
    trial_expirations_range,
    trial_renewals_range,
    renewal_reminders_range,
]


def daily_sheet_range(t: ShopTables, first: date, last: date) -> DataFrame:
    """All metrics of every reporting day in [first, last]: report_date, Metrics, num."""
    return union_all([group(t, first, last) for group in METRIC_GROUPS])


def daily_sheet(t: ShopTables, as_of: date) -> DataFrame:
    """All 34 metrics of ``as_of``, ordered by label."""
    return daily_sheet_range(t, as_of, as_of).select("Metrics", "num").orderBy("Metrics")


def sheet_texts(sheets: DataFrame) -> DataFrame:
    """Per reporting day: the date, then one 'label: value' line per metric in label order.

    Whole numbers print without a decimal part; a missing value prints empty.  The lines
    of a day (a few dozen) are gathered by a grouped Spark aggregate.
    """
    num = F.col("num")
    value = (F.when(num.isNull(), F.lit(""))
             .when(num == F.floor(num), num.cast("bigint").cast("string"))
             .otherwise(num.cast("string")))
    lines = sheets.select("report_date", F.struct(
        "Metrics", F.concat(F.col("Metrics"), F.lit(": "), value).alias("line")).alias("m"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list("m")), lambda m: m["line"]), "\n")
    return lines.groupBy("report_date").agg(body.alias("body")).select(
        "report_date",
        F.concat(F.date_format("report_date", "yyyy-MM-dd"), F.lit("\n"), F.col("body"))
        .alias("report_text"))


# ---- registered reports ----------------------------------------------------------------

def _metric_report(group):
    def report(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
        t, as_of = setup(spark, source, as_of)
        return group(t, as_of, as_of).select("Metrics", "num")
    report.__doc__ = group.__doc__
    return report


kpi_trial_joins_yesterday = _metric_report(trial_joins_yesterday_range)
kpi_active_members_today = _metric_report(active_members_today_range)
kpi_trials_last_60_days = _metric_report(trials_last_60_days_range)
kpi_package_members_yesterday = _metric_report(package_members_yesterday_range)
kpi_ontime_express_yesterday = _metric_report(ontime_express_yesterday_range)
kpi_express_delivered_yesterday = _metric_report(express_delivered_yesterday_range)
kpi_trial_expirations = _metric_report(trial_expirations_range)
kpi_trial_renewals = _metric_report(trial_renewals_range)
kpi_renewal_reminders = _metric_report(renewal_reminders_range)


def daily_kpi_report(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """The 34-line daily membership sheet of ``as_of``: ``Metrics``, ``num``."""
    t, as_of = setup(spark, source, as_of)
    return daily_sheet(t, as_of)


def kpi_text_report(spark: SparkSession, source, as_of: date | None = None) -> DataFrame:
    """The daily sheet as text: ``report_date``, ``report_text``."""
    t, as_of = setup(spark, source, as_of)
    return sheet_texts(daily_sheet_range(t, as_of, as_of))


def daily_kpi_range(spark: SparkSession, source, first_day: date | None = None,
                    last_day: date | None = None) -> DataFrame:
    """The daily sheet of every day in [first_day, last_day] (default: the seven days
    ending on the reporting day), computed in one plan: ``report_date``, ``Metrics``,
    ``num``.  Each day's rows equal that day's ``daily_kpi_report``."""
    t, as_of = setup(spark, source, last_day)
    last_day = last_day or as_of
    first_day = first_day or last_day - days(6)
    return daily_sheet_range(t, first_day, last_day)
