"""Distinct counts over overlapping windows against sets built row by row."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from memberlens.operators.windows import days_before_bits, distinct_window_counts
from memberlens.plans import orders

MONDAYS = [date(2019, 4, 1) + timedelta(days=7 * k) for k in range(5)]


def test_counts_equal_sets(spark):
    dice = random.Random(1)
    rows = [(dice.choice("ab"), dice.choice([None, *range(12)]), dice.randrange(30), date(2019, 2, 20) + timedelta(days=dice.randrange(80)))
            for _ in range(400)]
    rows += [("a", 99, 5, date(2019, 4, 10))] * 300 + [("a", 1, 1, None), ("c", 5, 5, date(2018, 1, 1))]
    sets = defaultdict(lambda: (set(), set()))
    for plan, customer, order, day in rows:
        for k, monday in enumerate(MONDAYS):
            if day and monday - timedelta(days=30) <= day < monday:
                sets[plan, k][0].update({customer} - {None})
                sets[plan, k][1].update({order} if order % 2 else set())
    expected = {key: (len(a), len(b)) for key, (a, b) in sets.items() if a or b}
    bits = days_before_bits(F.col("day"), MONDAYS, 30)
    found = distinct_window_counts(
        spark.createDataFrame(rows, "plan string, customer long, order_no long, day date"), ["plan"],
        {"customers": (F.col("customer"), bits), "odd_orders": (F.col("order_no"), F.when(F.col("order_no") % 2 == 1, bits))}, len(MONDAYS))
    assert {(r.plan, r.window): (r.customers, r.odd_orders) for r in found.collect()} == expected


def test_orders_are_not_copied_by_week(spark, small_dir):
    for report in (orders.rolling_30d_shop_orders, orders.weekly_orders_per_subscriber_all):
        plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "explode(sequence(date_add" not in plan and "Expand" not in plan
