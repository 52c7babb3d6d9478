"""Physical plans: filters reach the scan, no nested-loop or cartesian joins, no Python."""

from __future__ import annotations

import pytest

from memberlens.plans import cohorts, delivery, kpi, members, orders, products, traffic, trials
from memberlens.plans.common import setup

BAD_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    kpi.daily_kpi_report, orders.weekly_orders_per_subscriber_express,
    orders.rolling_30d_shop_orders, orders.member_orders_30d, trials.trial_conversion_weekly,
    cohorts.trial_cohort_card, delivery.ontime_delivery_share, members.new_subscriptions_by_type,
    traffic.landing_page_traffic, orders.top_order_customers_weekly,
], ids=lambda f: f.__name__)
def test_no_nested_loops_or_python(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    for node in BAD_NODES:
        assert node not in text, node


def test_window_filters_reach_parquet(spark, small_dir):
    text = plan_text(trials.trial_joins_by_platform(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_shard_bounds_reach_parquet(spark, small_dir):
    text = plan_text(traffic.landing_page_traffic(spark, small_dir))
    assert "GreaterThanOrEqual(shard" in text and "LessThanOrEqual(shard" in text
    assert "hits:array<struct<page:struct<pagePath:st" in text


def test_top_k_is_cut_before_the_shuffle(spark, small_dir):
    text = plan_text(orders.top_order_customers_weekly(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_tables_that_grow_with_customers_are_not_broadcast(spark, small_dir):
    t, as_of = setup(spark, small_dir, None)
    for df in (orders._matched_orders(t, as_of, True), cohorts.trial_cohort(t, "all", as_of),
               members.new_subscriptions_by_type(spark, t, as_of), members.member_week_rows(t, as_of)):
        assert "Broadcast" not in plan_text(df)
    # Only the warehouses.
    assert plan_text(products.eligible_products_by_warehouse(spark, t)).count("BroadcastExchange") <= 1
