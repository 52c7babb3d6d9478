"""Alerts against the daily sheets they summarise, and stock moves against plain serving in order."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

from memberlens.plans import alerts, kpi, products
from memberlens.sources.tables import ShopTables
from tests.tables import write_tables


def test_alerts_equal_the_sheets_of_the_weekday(spark, medium_dir):
    t = ShopTables(spark, medium_dir)
    day = t.latest_snapshot_day()
    first = day - timedelta(days=56)
    sheets = defaultdict(dict)
    for row in kpi.daily_sheet_range(t, first, day).collect():
        if "(daily)" in row.Metrics:
            sheets[row.Metrics][row.report_date] = row.num
    found = {row.Metrics: row for row in alerts.kpi_alerts(spark, t, limit=1.5).collect()}
    assert set(found) == set(alerts.DAILY_LINES) >= set(sheets)
    for name, row in found.items():
        none = None if name == kpi.SHARE_METRIC else 0.0
        num, *past = [sheets[name].get(day - timedelta(days=7 * k), none) for k in range(9)]
        num, past = (none if num is None else num), [none if x is None else x for x in past]
        past = [x for x in past if x is not None]
        usual = median(past)
        spread = sum(abs(x - usual) for x in past) / len(past)
        assert (row.num, row.usual) == (num, usual) and math.isclose(row.spread, spread)
        assert row.alert == (num is not None and abs(num - usual) > 1.5 * spread)


def test_alerts_without_any_data(spark, scratch_dir):
    rows = alerts.kpi_alerts(spark, write_tables(spark, scratch_dir, {}), as_of=alerts.date(2019, 3, 4)).collect()
    assert {(row.num, row.usual, row.alert) for row in rows if row.Metrics != kpi.SHARE_METRIC} == {(0.0, 0.0, False)}
    assert [(row.num, row.usual, row.spread, row.alert) for row in rows if row.Metrics == kpi.SHARE_METRIC] == [(None, None, None, False)]


def served_in_order(stock: dict[int, int]) -> list[tuple[int, int, int]]:
    """Moves (from, to, units) for one product, one unit after another."""
    spare = [w for w, n in sorted(stock.items(), key=lambda x: (-x[1], x[0])) for _ in range(n - 2)]
    moves = defaultdict(int)
    for warehouse, n in sorted(stock.items(), key=lambda x: (-x[1], x[0])):
        if n < 2:
            if 2 - n > len(spare):
                break
            for giver in spare[:2 - n]:
                moves[giver, warehouse] += 1
            del spare[:2 - n]
    return [(*pair, n) for pair, n in moves.items()]


def test_stock_moves_equal_serving_in_order(spark, scratch_dir):
    dice = random.Random(1)
    lines = [(dice.randrange(9), product, dice.choice([-3.0, 0.0, 0.9, 1.0, 1.5, 2.0, 3.7, 6.0, None, math.nan, math.inf, -math.inf]), None)
             for product in range(60) for _ in range(dice.randrange(14))]
    attributes = [(product, "support_p2h_delivery" if product % 5 else "Support_P2H_Delivery", store, 1) for product in range(60) for store in (0, 1)]
    warehouses = [(k, "C", "name", 1) for k in range(8)]  # the ninth is unknown
    folder = write_tables(spark, scratch_dir, {"stock_item": lines, "product_attr": attributes, "warehouse_dim": warehouses})
    stock = defaultdict(lambda: defaultdict(int))
    for warehouse, product, qty, _ in lines:
        if product % 5 and 0 < warehouse < 8:
            stock[product][warehouse] += math.floor(qty) if qty is not None and math.isfinite(qty) else 0
    expected = sorted((product, *move) for product, held in stock.items() for move in served_in_order(held))
    found = products.stock_rebalance_plan(spark, folder)
    assert expected and sorted(map(tuple, found.collect())) == expected
