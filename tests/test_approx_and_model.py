"""Approximate reports stay within their error budgets; the propensity model learns."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from memberlens.plans import approx, propensity
from memberlens.plans.common import reference_sql
from memberlens.plans.kpi import trial_payment_flags
from tests.compare import run_duckdb
from tests.tables import write_tables


def test_approx_buyers_within_two_percent(spark, medium_dir):
    got = {r.local_date: (r.buyers, r.orders) for r in
           approx.approx_distinct_buyers_daily(spark, medium_dir).collect()}
    _, exact = run_duckdb("""
        select cast(timezone('UTC', created_at) + interval 7 hour as date),
               count(distinct customer_id), count(distinct coalesce(original_increment_id, increment_id))
        from shop_order where status in ('complete', 'giao_hang_thanh_cong') group by 1""", medium_dir)
    assert len(got) == len(exact)
    for day, buyers, orders in exact:
        b, o = got[day]
        assert abs(b - buyers) <= 0.02 * buyers and abs(o - orders) <= 0.02 * orders


def test_approx_landing_within_three_percent(spark, medium_dir):
    got = {(r.isoyearweek, r.page_path): (r.visit, r.pct) for r in
           approx.approx_weekly_landing_visits(spark, medium_dir).collect()}
    exact_sql = reference_sql("landing_page_traffic").replace(
        "where s.shard between p.lo and p.hi", "")
    _, exact = run_duckdb(exact_sql, medium_dir)
    assert set(got) == {(w, p) for w, p, _, _ in exact}
    for week, path, visit, pct in exact:
        v, q = got[(week, path)]
        assert abs(v - visit) <= 0.03 * visit and abs(q - pct) <= 0.06 * pct


def test_delay_quantiles_within_rank_bounds(spark, medium_dir):
    got = {(r.code, r.iosyearweek): r for r in
           approx.approx_delivery_delay_quantiles(spark, medium_dir).collect()}
    _, pairs = run_duckdb("""
        select distinct o.increment_id, x.actual_delivery, w.code,
          cast(isoyear(cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date)) as varchar) || '-' ||
          cast(week(cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date)) as varchar) as wk,
          (epoch(x.actual_delivery) - epoch(o.created_at)) / 3600.0 as hours
        from shop_order o join delivery_order x on x.order_id = o.entity_id
        left join warehouse_dim w on w.id = o.processing_warehouse_id
        where o.shipping_plan_id = 3 and x.actual_delivery is not null""", medium_dir)
    groups: dict = {}
    for _, _, code, wk, hours in pairs:
        groups.setdefault((code, wk), []).append(hours)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values = np.sort(np.array(values))
        row = got[key]
        assert row.deliveries == len(values)
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            lo = values[max(0, int(np.ceil((q - 0.01) * len(values))) - 1)]
            hi = values[min(len(values) - 1, int(np.ceil((q + 0.01) * len(values))) - 1)]
            assert lo - 1e-6 <= value <= hi + 1e-6


def test_propensity_learns_a_planted_signal(spark, scratch_dir):
    """Made-up trials where card payers renew and others do not: held-out ranking is right."""
    start = datetime(2019, 1, 1, tzinfo=timezone.utc)
    reg, subs = [], []
    for cid in range(400):
        card = cid % 2 == 0
        at = start + timedelta(hours=7 * cid)
        reg.append((cid, cid, 10_000 + cid, at, "cybersource" if card else "cod", "web", "x"))
        subs.append((10_000 + cid, cid, at, at + timedelta(days=60), at, 1))
        if card:
            subs.append((20_000 + cid, cid, at + timedelta(days=60), at + timedelta(days=90),
                         at + timedelta(days=60), 1))
    folder = write_tables(spark, scratch_dir, {"trial_registration": reg,
                                               "member_subscription": subs})
    from memberlens.sources.tables import ShopTables
    t = ShopTables(spark, folder)
    features = propensity.trial_features(t)
    train = features.where("customer_id % 5 != 3")
    held_out = features.where("customer_id % 5 = 3")
    model = propensity.propensity_pipeline().fit(train)
    rows = model.transform(held_out).select("converted", "probability").collect()
    pos = [r.probability[1] for r in rows if r.converted == 1.0]
    neg = [r.probability[1] for r in rows if r.converted == 0.0]
    assert pos and neg and min(pos) > max(neg)
    scored = propensity.score_trials(features, as_of=date(2019, 6, 30))
    assert scored.count() == 400
    assert trial_payment_flags(t).count() == 400

    day = date(2019, 4, 10)
    later = datetime(2019, 4, 12, tzinfo=timezone.utc)
    cut = {"trial_registration": [r for r in reg if r[3] < later],
           "member_subscription": [s for s in subs if s[4] < later]}
    known = propensity.trial_renewal_propensity(
        spark, write_tables(spark, os.path.join(scratch_dir, "cut"), cut), day)
    every = propensity.trial_renewal_propensity(spark, folder, day)
    scores = [{row.customer_id: row.score for row in found.collect()} for found in (known, every)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-4) and 0 < len(scores[1]) < 400
