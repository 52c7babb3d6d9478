"""Which lines of the daily membership sheet are out of the ordinary for their weekday."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.aggregates import union_all
from memberlens.operators.sweep import day_grid
from memberlens.plans import kpi
from memberlens.plans.common import days, setup

#: Lines of the sheet that count what happened on one day, in the order of the sheet.
DAILY_LINES = [
    "A0_Free trial join (daily)", "A1_Free trial join (daily) IOS", "A2_Free trial join (daily) Android",
    kpi.SHARE_METRIC, kpi.DELIVERIES_METRIC, kpi.DELIVERED_METRIC,
    "F1.0_expiration (daily)", "F1.1_expiration_CC (daily)", "F1.2_expiration_NCC (daily)",
    "F2.0_renewal (daily)", "F2.1_renewal_CC (daily)", "F2.2_renewal_NCC (daily)",
]
WEEKS = 8
MIN_WEEKS = 4


def kpi_alerts(spark: SparkSession, source, as_of: date | None = None, limit: float = 5.0) -> DataFrame:
    """The daily lines of the sheet with their usual value on this weekday, and whether to look into them.

    ``usual`` is the median over the same weekday of the eight weeks before, ``spread`` the mean
    distance from it; both are null with fewer than four values.  A line raises an ``alert`` when
    it is further from its usual value than ``limit`` times the spread.  Counts without a row are 0;
    the on-time share is left out on days without deliveries.  All weeks are built by one plan.
    Columns: Metrics, num, usual, spread, alert.
    """
    t, as_of = setup(spark, source, as_of)
    first = as_of - days(7 * WEEKS)
    ranges = [kpi.trial_joins_yesterday_range, kpi.express_delivery_range, kpi.trial_expirations_range, kpi.trial_renewals_range]
    values = union_all([build(t, first, as_of) for build in ranges]).where(F.col("Metrics").isin(DAILY_LINES))
    grid = day_grid(spark, first, as_of, DAILY_LINES).where(F.datediff(F.lit(as_of), "report_date") % 7 == 0)
    count = F.when(F.col("Metrics") != kpi.SHARE_METRIC, 0.0)
    today = F.col("report_date") == F.lit(as_of)
    lines = (grid.join(values, ["report_date", "Metrics"], "left").withColumn("num", F.coalesce("num", count))
             .groupBy("Metrics")
             .agg(F.max(F.when(today, F.col("num"))).alias("num"), F.median(F.when(~today, F.col("num"))).alias("median"),
                  F.collect_list(F.when(~today, F.col("num"))).alias("past")))
    enough = F.size("past") >= MIN_WEEKS
    distances = F.aggregate("past", F.lit(0.0), lambda total, x: total + F.abs(x - F.col("median")))
    return (lines.select("Metrics", "num", F.when(enough, F.col("median")).alias("usual"),
                         F.when(enough, distances / F.size("past")).alias("spread"))
            .withColumn("alert", F.coalesce(F.abs(F.col("num") - F.col("usual")) > limit * F.col("spread"), F.lit(False))))
