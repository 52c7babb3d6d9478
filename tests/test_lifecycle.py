"""Hand-made rows for the reports that follow members, visits and open orders over time."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from memberlens.operators.intervals import one_sided_ranges
from memberlens.plans import delivery, lifecycle, traffic
from tests.tables import write_tables

DAY = date(2019, 3, 4)


def at(day: date, hour: int = 12) -> datetime:
    """The instant of a local hour."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(hours=hour - 7)


def later(n: int) -> date:
    return DAY + timedelta(days=n)


def listed(day: int, customer: int, order: int, kind: str | None = "active", name: str | None = None, start: int = 0) -> tuple:
    return (later(day), "2019-10", kind, customer, customer, None, name, "code", "web", order, later(start))


def subscription(number: int, customer: int, first: int, last: int | None, status: int | None = 1) -> tuple:
    return (number, customer, at(later(first)), None if last is None else at(later(last)), at(later(first)), status)


def placed(number: int, customer: int, day: int, status: str = "complete", replaces: str | None = None, hour: int = 12,
           shard: int | None = None, plan: int = 1, text: str | None = None, due: datetime | None = None, warehouse: int = 1) -> tuple:
    return (number, f"n{number}", replaces, customer, at(later(day), hour), status, plan, 0, warehouse, 1, "instock", text, due,
            later(day if shard is None else shard).strftime("%y%m%d"))


def test_one_sided_ranges_equal_brute_force(spark):
    dice = random.Random(1)
    rows = [(key, dice.random() < 0.5, start, start + dice.randrange(-1, 9))
            for key in range(30) for start in [dice.randrange(40) for _ in range(dice.randrange(12))]]
    rows += [(40, side, 3, 3) for side in (True, False) for _ in range(5)] + [(41, True, k, k) for k in range(500)]
    covered: dict = {}
    for key, side, start, end in rows:
        for day in range(start, end + 1):
            covered.setdefault((key, day), set()).add(side)
    expected = []
    for (key, day), sides in sorted(covered.items()):
        if len(sides) == 1:
            side = min(sides)
            if expected and expected[-1][:2] == [key, side] and expected[-1][3] == later(day - 1):
                expected[-1][3] = later(day)
            else:
                expected.append([key, side, later(day), later(day)])
    days = [(key, side, later(start), later(end)) for key, side, start, end in rows] + [(1, True, None, DAY), (1, False, DAY, None)]
    ranges = spark.createDataFrame(days, "k long, side boolean, s date, e date")
    found = one_sided_ranges(ranges, ["k"], "side", "s", "e").collect()
    assert sorted(map(list, found)) == sorted(expected)


def test_audit_finds_gaps_and_other_customers(spark, scratch_dir):
    snapshot = [listed(k, 1, 10) for k in (0, 1, 4, 5, 5)] + [listed(k, 3, 20) for k in range(3)] + [listed(9, 5, 50)]
    subscriptions = [subscription(10, 1, -5, 5), subscription(20, 2, 0, 2), subscription(30, 4, 8, 40), subscription(50, 5, 9, None),
                     subscription(60, 6, 0, 9, status=0)]
    folder = write_tables(spark, scratch_dir, {"member_snapshot": snapshot, "member_subscription": subscriptions})
    found = sorted(map(tuple, lifecycle.snapshot_subscription_audit(spark, folder).collect()))
    assert found == [(10, 1, "missing", later(2), later(3), 2), (20, 2, "missing", later(0), later(2), 3),
                     (20, 3, "extra", later(0), later(2), 3), (30, 4, "missing", later(8), later(9), 2),
                     (50, 5, "extra", later(9), later(9), 1)]


def test_uplift_windows_end_with_their_days(spark, scratch_dir):
    orders = [placed(1, 9, -60), placed(2, 9, 60)]  # the span of the order history
    orders += [placed(10 + k, 1, day, hour=hour) for k, (day, hour) in enumerate([(-31, 23), (-30, 0), (-1, 23), (0, 0), (29, 23), (30, 0)])]
    orders += [placed(20, 1, -3, replaces="n0"), placed(21, 1, 3, replaces="n0"), placed(22, 1, 4, status="canceled")]
    subscriptions = [subscription(5, 1, 0, 60), subscription(6, 1, 0, 90), subscription(7, 2, 1, 60), subscription(8, 3, -31, 5)]
    trials = [(1, 2, 7, at(DAY), "cod", "web", None)]
    folder = write_tables(spark, scratch_dir, {"shop_order": orders, "member_subscription": subscriptions, "trial_registration": trials})
    found = sorted(map(tuple, lifecycle.membership_order_uplift(spark, folder).collect()))
    assert found == [("2019-10", "paid", 1, 3, 3, 1.0), ("2019-10", "trial", 1, 0, 0, None)]


def test_next_package_by_start_and_id(spark, scratch_dir):
    month, year = "Gói 1 Tháng", "Gói 1 Năm"
    snapshot = [listed(5, 1, 10, "deactive"), listed(8, 1, 12, "deactive", month, 6), listed(8, 1, 11, "deactive", year, 6),
                listed(9, 1, 13, "active", "other", 40), listed(5, 2, 20, "deactive"), listed(6, 3, 30, "active")]
    folder = write_tables(spark, scratch_dir, {"member_snapshot": snapshot + snapshot[:2]})
    found = {(r.package, r.next_package): (r.periods, r.share) for r in lifecycle.package_transitions(spark, folder).collect()}
    assert found == {("5.Free trial", "1.Gói 1 Năm"): (1, 0.5), ("5.Free trial", "none"): (1, 0.5),
                     ("1.Gói 1 Năm", "3.Gói 1 Tháng"): (1, 1.0), ("3.Gói 1 Tháng", "unknown"): (1, 1.0)}


def test_history_restores_the_list_of_any_day(spark, small_dir, scratch_dir):
    history = lifecycle.member_history(spark, small_dir, scratch_dir)
    snapshot = spark.read.parquet(f"{small_dir}/member_snapshot.parquet")
    days = [row.date for row in snapshot.select("date").distinct().orderBy("date").collect()]
    assert history.count() < snapshot.distinct().count() / 3
    for day in (days[0], days[len(days) // 2], days[-1]):
        listed = snapshot.where(snapshot.date == day).drop("date", "iosyearweek").distinct()
        found = lifecycle.members_on(history, day)
        assert found.columns == listed.columns
        assert sorted(found.collect(), key=str) == sorted(listed.collect(), key=str) != []


def test_purchase_counts_after_the_landing_hit_only(spark, scratch_dir):
    def hit(path: str | None, sale: str | None = None) -> tuple:
        return ((path,), (sale,), "PAGE")

    visits = [[hit("/x", "sale"), hit("/hoivien")], [hit("/hoivien"), hit(None), hit("/pay", "sale")], [hit("/hoivien", "sale")],
              [hit("/m/hoivien"), hit("/pay", "sale")], None, [], [(None, None, None), hit("/hoivien?src=pdp-1"), (None, ("sale",), None)]]
    rows = [("190304", str(k), k, at(DAY), hits) for k, hits in enumerate(visits)] + [("190305", "0", 0, at(DAY), visits[1]), ("190304", None, 1, at(DAY), visits[1])]
    folder = write_tables(spark, scratch_dir, {"web_session": rows})
    found = {r.page_path: (r.isoyearweek, r.visits, r.purchases) for r in traffic.landing_purchase_funnel(spark, folder).collect()}
    assert found == {"Direct": ("2019-10", 3, 2), "PDP": ("2019-10", 1, 1)}


def test_orders_are_overdue_as_they_stood_at_the_time(spark, scratch_dir):
    text = later(1).strftime("by %d/%m/%Y")
    orders = [placed(1, 1, 0, "processing", text=text),  # due at midnight after the written day
              placed(2, 1, 0, "processing", text=text), placed(2, 1, 0, "complete", text=text, shard=3),
              placed(3, 1, 0, "processing", text=text), placed(3, 1, 0, "complete", text=text, shard=9),
              placed(4, 1, 0, "processing", plan=3, due=at(later(3), 6)), placed(5, 1, 0, "processing", plan=3, text=text),
              placed(6, 1, 0, "processing", replaces="n7", text="by 01/01/2019"), placed(7, 1, 0, "canceled", text=text),
              placed(8, 1, 0, "processing", text=text), placed(9, 1, 0, "processing", text=text)]
    deliveries = [(8, at(later(3)), "190307"), (9, at(later(7)), "190311"), (9, None, "190307")]
    now = datetime(2019, 3, 8, 12)
    tables = {"shop_order": orders + orders[:3], "delivery_order": deliveries, "warehouse_dim": [(1, "SGN", "Saigon", 1)]}
    folder = write_tables(spark, scratch_dir, tables)
    found = {r.entity_id: (r.metric, r.hours_overdue, r.code) for r in delivery.overdue_orders(spark, folder, later(0), now).collect()}
    late = ("standard", 60.0, "SGN")
    assert found == {1: late, 3: late, 4: ("express", 30.0, "SGN"), 6: late, 9: late}


@pytest.mark.parametrize("report", [lifecycle.snapshot_subscription_audit, lifecycle.package_transitions,
                                    lifecycle.membership_order_uplift, traffic.landing_purchase_funnel])
def test_empty_tables_give_no_rows(spark, tmp_path, report):
    assert report(spark, write_tables(spark, str(tmp_path / "tables"), {})).collect() == []
