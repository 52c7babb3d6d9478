"""Entry points that run many reports and store them.

* ``weekly_reports_run`` builds every weekly report for one reporting day and writes
  each to its own folder.  The weekly movement table and the shop-wide orders are written before
  the weekly orders reports, which read them back, so they share one stored result.
* ``daily_kpi_backfill`` builds the daily sheet and its text for each day of a range.

Both resume after a stop: a report (or day) already committed (Spark's ``_SUCCESS``
marker) is not built again, and nothing already written is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.aggregates import union_all
from memberlens.plans import cohorts, delivery, members, orders, products, traffic, trials
from memberlens.plans.common import days, setup
from memberlens.plans.kpi import daily_sheet_range, sheet_texts
from memberlens.session import work_dir
from memberlens.sources.fs import child_dirs, exists
from memberlens.sources.tables import ShopTables

MOVEMENT = "subscriber_movement_weekly"
SHOP_ORDERS = "rolling_30d_shop_orders"


def _weekly_reports(t: ShopTables, as_of: date,
                    written: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The reports in the order they are written; ``written`` reads one written before."""
    spark = t.spark

    def per_subscriber(express_only: bool) -> DataFrame:
        return orders.weekly_orders_per_subscriber(t, as_of, express_only, written(MOVEMENT), written(SHOP_ORDERS))

    return {
        "trial_joins_by_platform": lambda: trials.trial_joins_by_platform(spark, t, as_of),
        "trial_signups_card_vs_other": lambda: trials.trial_signups_card_vs_other(spark, t, as_of),
        "trial_signups_by_source": lambda: trials.trial_signups_by_source(spark, t),
        "new_subscriptions_by_platform":
            lambda: members.new_subscriptions_by_platform(spark, t, as_of),
        "new_subscriptions_by_type": lambda: members.new_subscriptions_by_type(spark, t, as_of),
        "weekly_active_by_plan": lambda: members.active_by_plan(written(MOVEMENT)),
        SHOP_ORDERS: lambda: orders.rolling_30d_shop_orders(spark, t, as_of),
        "member_orders_30d": lambda: orders.member_orders_30d(spark, t, as_of),
        "weekly_orders_per_subscriber_express": lambda: per_subscriber(True),
        "weekly_orders_per_subscriber_all": lambda: per_subscriber(False),
        "landing_page_traffic": lambda: traffic.landing_page_traffic(spark, t, as_of),
        "ontime_delivery_share": lambda: delivery.ontime_delivery_share(spark, t, as_of),
        "eligible_products_by_warehouse": lambda: products.eligible_products_by_warehouse(spark, t),
        "trial_cohort_card": lambda: cohorts.trial_cohort(t, "card", as_of),
        "trial_cohort_noncard": lambda: cohorts.trial_cohort(t, "noncard", as_of),
        "trial_cohort_all": lambda: cohorts.trial_cohort(t, "all", as_of),
    }


def weekly_reports_run(spark: SparkSession, source, as_of: date | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Write every weekly report of ``as_of`` under ``output_dir/as_of=<day>/<report>/run=<id>``.

    Every attempt writes to a new folder and counts once it is complete, so a stopped run
    is taken up again by the next one.

    Returns one row per report: ``report``, ``path``, ``rows`` (read back from storage).
    ``output_dir`` defaults to a new folder under the checkpoint root.
    """
    t, as_of = setup(spark, source, as_of)
    root = f"{(output_dir or work_dir(spark, 'weekly_reports')).rstrip('/')}/as_of={as_of}"

    def stored(name: str, build: Callable[[], DataFrame]) -> str:
        """The folder of a complete report, written now if there is none."""
        for run in sorted(child_dirs(spark, f"{root}/{name}")):
            if exists(spark, f"{root}/{name}/{run}/_SUCCESS"):
                return f"{root}/{name}/{run}"
        path = f"{root}/{name}/run={uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(path)
        return path

    written = {MOVEMENT: stored(MOVEMENT, lambda: members.movement(t, as_of))}
    for name, build in _weekly_reports(t, as_of, lambda name: spark.read.parquet(written[name])).items():
        written[name] = stored(name, build)
    summaries = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
                 for name, path in written.items()]
    return union_all(summaries)


def daily_kpi_backfill(spark: SparkSession, source, first_day: date | None = None,
                       last_day: date | None = None, output_dir: str | None = None) -> DataFrame:
    """Build the daily sheet and its text for every day of [first_day, last_day]
    (default: the seven days ending on the reporting day), skipping days already stored.

    The days still missing are built by one plan (``daily_sheet_range``) and written as
    one run: ``output_dir/run=<id>/sheet`` and ``.../text``.  A run counts once its text
    is committed, so a stopped run is rebuilt.  Returns one row per day of the range:
    ``report_date``, ``metrics`` (rows of the sheet) and ``report_text``.
    """
    t, as_of = setup(spark, source, last_day)
    last_day = last_day or as_of
    first_day = first_day or last_day - days(6)
    root = (output_dir or work_dir(spark, "daily_kpi")).rstrip("/")
    runs = _complete_runs(spark, root)
    done = set()
    if runs:
        done = {r[0] for r in spark.read.parquet(*[f"{run}/text" for run in runs])
                .select("report_date").distinct().collect()}
    wanted = [first_day + days(i) for i in range((last_day - first_day).days + 1)]
    missing = [d for d in wanted if d not in done]
    if missing:
        run = f"{root}/run={uuid.uuid4().hex}"
        daily_sheet_range(t, min(missing), max(missing)) \
            .where(F.col("report_date").isin(*missing)) \
            .write.mode("errorifexists").parquet(f"{run}/sheet")
        sheet_texts(spark.read.parquet(f"{run}/sheet")) \
            .write.mode("errorifexists").parquet(f"{run}/text")
        runs.append(run)
    in_range = F.col("report_date").between(F.lit(first_day), F.lit(last_day))
    sheets = (spark.read.parquet(*[f"{run}/sheet" for run in runs]).where(in_range)
              .groupBy("report_date").agg(F.count(F.lit(1)).alias("metrics")))
    texts = spark.read.parquet(*[f"{run}/text" for run in runs]).where(in_range)
    return texts.join(sheets, "report_date").select("report_date", "metrics", "report_text")


def _complete_runs(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{name}" for name in sorted(child_dirs(spark, root))
            if name.startswith("run=") and exists(spark, f"{root}/{name}/text/_SUCCESS")]
