"""Hand-made rows for the semantics that are easy to get wrong."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from memberlens.functions import dates, labels
from memberlens.operators.chains import chain_roots
from memberlens.operators.joins import null_aware_anti_join
from memberlens.plans import cohorts, kpi, members, orders, traffic, trials
from memberlens.plans.loads import latest_per_order
from tests.tables import write_tables


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_local_date_and_week_keys(spark):
    df = spark.createDataFrame([(utc(2019, 1, 6, 16, 59, 59),), (utc(2019, 1, 6, 17, 0, 0),),
                                (utc(2018, 12, 30, 17, 0, 0),)], "ts timestamp")
    rows = df.select(
        dates.local_date(F.col("ts")).alias("d"),
        dates.iso_key(dates.local_date(F.col("ts"))).alias("iso"),
        dates.iso_key_padded(dates.utc_date(F.col("ts"))).alias("utc_week"),
        dates.calendar_key(dates.local_date(F.col("ts"))).alias("cal"),
        dates.sunday_start(dates.local_date(F.col("ts"))).alias("sun"),
        dates.monday_start(dates.local_date(F.col("ts"))).alias("mon"),
    ).collect()
    assert [r.d for r in rows] == [date(2019, 1, 6), date(2019, 1, 7), date(2018, 12, 31)]
    assert [r.iso for r in rows] == ["2019-1", "2019-2", "2019-1"]
    assert [r.utc_week for r in rows] == ["2019-01", "2019-01", "2018-52"]
    assert rows[2].cal == "2018-01"
    assert rows[0].sun == date(2019, 1, 6) and rows[0].mon == date(2018, 12, 31)


def test_local_date_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(utc(2019, 1, 6, 17, 0, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(dates.local_date(F.col("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == date(2019, 1, 7)


def test_python_week_starts():
    assert dates.py_sunday_start(date(2019, 1, 6)) == date(2019, 1, 6)
    assert dates.py_sunday_start(date(2019, 1, 7)) == date(2019, 1, 6)
    assert dates.py_monday_start(date(2019, 1, 6)) == date(2018, 12, 31)


def test_written_dates(spark):
    df = spark.createDataFrame([("Giao 05/06/2019 nhe",), ("no date",), ("31/02/2019",),
                                ("first 01/02/2019 then 03/04/2019",), (None,)], "s string")
    got = [r[0] for r in df.select(labels.written_date(F.col("s"))).collect()]
    assert got == [date(2019, 6, 5), None, None, date(2019, 2, 1), None]


def test_package_labels_are_exact(spark):
    names = ["Gói 1 Tháng", "gói 1 tháng", "Gói 1 Năm", "Gói 9 Tháng", None,
             "Gói 3 Tháng"]  # the last is written with decomposed accents
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(labels.package_label(F.col("n")).alias("l"),
                    labels.plan_code(F.col("n")).alias("p")).collect()
    assert [r.l for r in got] == ["3.Gói 1 Tháng", None, "1.Gói 1 Năm", None, "5.Free trial", None]
    assert [r.p for r in got] == ["1", "FT", "12", "FT", "FT", "FT"]


def test_not_in_with_null_empties_result(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    without_null = spark.createDataFrame([(1,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert null_aware_anti_join(left, with_null.withColumnRenamed("k", "r"), "k", "r").count() == 0
    assert [r.k for r in null_aware_anti_join(
        left, without_null.withColumnRenamed("k", "r"), "k", "r").collect()] == [2]
    assert null_aware_anti_join(left, empty.withColumnRenamed("k", "r"), "k", "r").count() == 3


def test_chain_roots(spark):
    edges = spark.createDataFrame(
        [("c", "b"), ("b", "a"), ("d", "c"),          # d -> c -> b -> a
         ("x", "y"), ("y", "x"),                      # a cycle
         ("m", "n1"), ("m", "n2"), ("p", "m")],       # m has two originals
        "src string, dst string")
    got = {r.src: (r.root, r.depth) for r in chain_roots(edges).collect()}
    assert got["c"] == ("a", 2) and got["d"] == ("a", 3) and got["b"] == ("a", 1)
    assert got["x"] == (None, None) and got["y"] == (None, None)
    assert got["m"] == (None, None) and got["p"] == (None, None)


def test_latest_order_row_wins_whatever_the_merge_order(spark):
    cols = "entity_id long, status string, shard string"
    rows = [(1, "processing", "190101"), (1, "complete", "190103"), (1, "complete", "190103"),
            (2, "canceled", "190102"), (None, "complete", "190101")]
    df = spark.createDataFrame(rows, cols)
    once = sorted(latest_per_order(df).collect())
    twice = sorted(latest_per_order(df.unionByName(df)).collect())
    stepwise = latest_per_order(latest_per_order(df.where("shard <= '190102'"))
                                .unionByName(df.where("shard > '190102'")))
    assert once == twice == sorted(stepwise.collect())
    assert [(r.entity_id, r.status) for r in once] == [(1, "complete"), (2, "canceled")]


def _trial_tables(spark, folder):
    reg = [  # made-up registrations: card, other, null payment, repeated customer
        (1, 10, 100, utc(2019, 6, 28, 18, 0), "cybersource", "mobile-ios", "web"),
        (2, 11, 101, utc(2019, 6, 28, 20, 0), "cod", "mobile-android", " Web"),
        (3, 12, 102, utc(2019, 6, 29, 1, 0), None, "mobile-ios ", ""),
        (4, 10, 103, utc(2019, 6, 29, 2, 0), "CyberSource", "web", None),
    ]
    subs = [  # trial subscriptions 100-103, paid 200 (customer 10), 201 (customer 11)
        (100, 10, utc(2019, 4, 1), utc(2019, 5, 31), utc(2019, 4, 1), 1),
        (101, 11, utc(2019, 4, 1), utc(2019, 6, 28, 18, 0), utc(2019, 4, 1), 1),
        (102, 12, utc(2019, 4, 1), utc(2019, 3, 1), utc(2019, 4, 1), 1),
        (103, 10, utc(2019, 4, 1), None, utc(2019, 4, 1), 2),
        (200, 10, utc(2019, 6, 1), utc(2019, 7, 1), utc(2019, 6, 28, 18, 30), 1),
        (201, 11, utc(2019, 6, 29), utc(2019, 7, 29), utc(2019, 6, 29, 3, 0), 1),
    ]
    snap = [(date(2019, 6, 30), "2019-26", "active", 10, 10, 1, "Gói 1 Tháng", "OC1", "web",
             1, date(2019, 6, 1))]
    return write_tables(spark, folder, {"trial_registration": reg, "member_subscription": subs,
                                        "member_snapshot": snap})


def test_trial_kpis_on_edges(spark, scratch_dir):
    folder = _trial_tables(spark, scratch_dir)
    got = {r.Metrics: r.num for r in kpi.daily_kpi_report(spark, folder).collect()}
    # yesterday (local) is 2019-06-29: registrations 1, 2, 3 (local), card 1, other 1
    assert got["A0_Free trial join (daily)"] == 3
    assert got["A1_Free trial join (daily) IOS"] == 1      # 'mobile-ios ' does not count
    assert got["A2_Free trial join (daily) Android"] == 1
    assert got["B11_CC"] == 1 and got["B12_NCC"] == 2      # 'CyberSource' is another method
    assert got["F1.0_expiration (daily)"] == 1             # subscription 101 ends 06-29 local
    assert got["F2.0_renewal (daily)"] == 2                # 200 and 201 bought 06-29 local
    assert got["F2.1_renewal_CC (daily)"] == 1 and got["F2.2_renewal_NCC (daily)"] == 2
    assert "D_Percentage on-time (daily)" not in got and got["E0_deliveries (daily)"] is None
    assert "B21_Mo1" not in got                            # not the exact package name
    assert got["F1.2_expiration_NCC (daily)"] == 1 and "F1.1_expiration_CC (daily)" not in got


def test_renewals_vanish_when_a_trial_id_is_null(spark, scratch_dir):
    folder = _trial_tables(spark, scratch_dir)
    reg = spark.read.parquet(f"{folder}/trial_registration.parquet")
    extra = spark.createDataFrame([(9, 99, None, utc(2019, 1, 1), "cod", "web", "x")],
                                  reg.schema)
    reg.unionByName(extra).coalesce(1).write.parquet(f"{folder}/reg2.parquet")
    from memberlens.sources.tables import ShopTables
    t = ShopTables(spark, folder, paths={"trial_registration": f"{folder}/reg2.parquet"})
    assert trials.renewal_subscription_ids(spark, t).count() == 0


def test_cohort_needs_exactly_sixty_days(spark, scratch_dir):
    subs = []
    reg = []
    for cid, length in [(1, 59), (2, 60), (3, 61)]:
        reg.append((cid, cid, cid * 10, utc(2019, 1, 1), "cybersource", "web", "x"))
        subs.append((cid * 10, cid, utc(2019, 1, 1), utc(2019, 1, 1 + 0) +
                     (utc(2019, 3, 2) - utc(2019, 1, 1)) * length / 60, utc(2019, 1, 1), 1))
    folder = write_tables(spark, scratch_dir, {"trial_registration": reg,
                                               "member_subscription": subs})
    rows = cohorts.trial_cohort_card(spark, folder, as_of=date(2019, 6, 30)).collect()
    assert {r.customer_in_first_week for r in rows} == {1}
    first = [r for r in rows if r.week_number == 0][0]
    assert first.retention_percent == 100.0


def test_subscription_without_end_covers_no_days(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, {
        "trial_registration": [(1, 1, 10, utc(2019, 1, 1), "cybersource", "web", "x"), (2, 2, 20, utc(2019, 1, 1), "cod", "web", "x")],
        "member_subscription": [(10 * c + k, c, start, end, start, 1) for c in (1, 2) for k, (start, end) in
                                enumerate([(utc(2019, 1, 1), utc(2019, 3, 2)), (utc(2019, 5, 1), None)])]})
    for job, members_ in ((cohorts.trial_cohort_card, 1), (cohorts.trial_cohort_noncard, 1), (cohorts.trial_cohort_all, 2)):
        rows = job(spark, folder, as_of=date(2019, 6, 30)).collect()
        assert max(r.in_week for r in rows) == date(2019, 2, 25)
        assert {r.customer_in_first_week for r in rows} == {members_}


def test_any_real_date_in_a_text_counts(spark):
    texts = ["31/02/2019", "31/02/2019 or 01/03/2019", "soon", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [r[0] for r in df.select(labels.has_written_date(F.col("text"))).collect()] == [False, True, False, False]


def test_week_key_rank_is_text_order(spark, scratch_dir):
    snap = [  # one made-up customer whose week keys sort '2019-10' < '2019-9' as text
        (date(2019, 3, 1), "2019-9", "new_subscription", 5, 5, 1, "Gói 1 Tháng", "A", "web", 1,
         date(2019, 3, 1)),
        (date(2019, 3, 8), "2019-10", "new_subscription", 5, 5, 1, "Gói 1 Tháng", "B", "web", 2,
         date(2019, 3, 8)),
    ]
    folder = write_tables(spark, scratch_dir, {"member_snapshot": snap})
    got = {r.iosyearweek: r.Customer_type for r in
           members.new_subscriptions_by_type(spark, folder, as_of=date(2019, 3, 10)).collect()}
    assert got == {"2019-10": "New subscriber - NCC", "2019-9": "Return Customer - Other"}


def test_landing_classes(spark, scratch_dir):
    def hit(path):
        return ((path,), (None,), "PAGE")
    sessions = [  # made-up sessions
        ("190624", "v1", 1, utc(2019, 6, 24), [hit("/hoivien?x=headerXlogo"), hit("/home")]),
        ("190624", "v2", 2, utc(2019, 6, 24), [hit("/m/hoivien")]),
        ("190624", "v3", 3, utc(2019, 6, 24), []),
        ("190624", "v4", 4, utc(2019, 6, 24), None),
        ("190624", "v5", 5, utc(2019, 6, 24), [hit("/hoivien"), hit(None)]),
    ]
    folder = write_tables(spark, scratch_dir, {"web_session": sessions})
    got = {(r.page_path, r.visit) for r in
           traffic.landing_page_traffic(spark, folder, as_of=date(2019, 6, 30)).collect()}
    assert got == {("Landing", 3), ("Logo", 1), ("Direct", 1)}


def test_top_customers_ties_break_by_id(spark, scratch_dir):
    rows = []
    for cid in range(30):  # made-up orders: customers 0-29 with 1 or 2 orders
        for k in range(1 + (cid % 2)):
            rows.append((cid * 10 + k, f"N{cid}-{k}", None, cid, utc(2019, 6, 25), "complete",
                         1, 0, 1, 1, "instock", "", None, "190625"))
    folder = write_tables(spark, scratch_dir, {"shop_order": rows})
    got = orders.top_order_customers_weekly(spark, folder).orderBy("rank").collect()
    assert len(got) == 20
    assert [r.customer_id for r in got[:3]] == [1, 3, 5] and got[15].customer_id == 0


def test_spells_merge_touching_ranges(spark, scratch_dir):
    subs = [
        (1, 7, utc(2019, 1, 1), utc(2019, 1, 10), utc(2019, 1, 1), 1),
        (2, 7, utc(2019, 1, 11), utc(2019, 1, 20), utc(2019, 1, 1), 1),   # touches
        (3, 7, utc(2019, 1, 5), utc(2019, 1, 6), utc(2019, 1, 1), 1),     # inside
        (4, 7, utc(2019, 2, 1), utc(2019, 2, 5), utc(2019, 1, 1), 1),     # gap
        (5, 7, utc(2019, 3, 5), utc(2019, 3, 1), utc(2019, 1, 1), 1),     # ends before start
    ]
    folder = write_tables(spark, scratch_dir, {"member_subscription": subs})
    got = sorted((r.spell_start, r.spell_end, r.subscriptions, r.days)
                 for r in cohorts.membership_spells(spark, folder).collect())
    assert got == [(date(2019, 1, 1), date(2019, 1, 20), 3, 20),
                   (date(2019, 2, 1), date(2019, 2, 5), 1, 5)]


def _merge_by_hand(ranges):
    """Spells of one key's (start, end) ranges, merged one range at a time."""
    spells = []
    for s, e in sorted(r for r in ranges if r[0] is not None and r[1] is not None and r[1] >= r[0]):
        if spells and (s - spells[-1][1]).days <= 1:
            last = spells[-1]
            spells[-1] = (last[0], max(last[1], e), last[2] + 1)
        else:
            spells.append((s, e, 1))
    return spells


def test_range_merge_equals_brute_force_with_a_hot_key(spark):
    import random
    from datetime import timedelta

    from memberlens.operators.intervals import merge_date_ranges

    rng = random.Random(7)
    base = date(2019, 1, 1)
    rows = []
    for key in [None, 1, 2, 3] + [10] * 60:     # key 10 holds most rows
        for _ in range(rng.randint(1, 8)):
            s = base + timedelta(days=rng.randint(0, 120))
            e = s + timedelta(days=rng.randint(-2, 20))
            rows.append((key, s, e))
    rows += rows[:15]                              # repeated rows
    rows += [(4, None, base), (4, base, None), (5, base, base),
             (5, base + timedelta(days=1), base + timedelta(days=1))]  # touching single days
    df = spark.createDataFrame(rows, "k long, s date, e date")
    got = sorted(((r.k if r.k is not None else -1), r.spell_start, r.spell_end, r.subscriptions, r.days)
                 for r in merge_date_ranges(df, "k", "s", "e").collect())
    want = []
    for key in {r[0] for r in rows}:
        for s, e, n in _merge_by_hand([(r[1], r[2]) for r in rows if r[0] == key]):
            want.append((key if key is not None else -1, s, e, n, (e - s).days + 1))
    assert got == sorted(want)


def test_key_day_events_equal_brute_force_with_a_hot_key(spark):
    import random
    from datetime import timedelta

    rng = random.Random(11)
    base = date(2019, 6, 1)
    rows = []
    for key in [None, 1, 2, 3, 4] + [9] * 80:      # key 9 holds most rows
        day = None if rng.random() < 0.05 else base + timedelta(days=rng.randint(0, 20))
        card = rng.choice([True, False, None])
        rows.append((key, day, card, rng.choice([True, False])))
    rows += rows[:10]                                # repeated rows
    df = spark.createDataFrame(rows, "k long, day date, card boolean, other boolean")
    lo, hi = base + timedelta(days=5), base + timedelta(days=12)
    flags = {"all": F.lit(True), "card": F.col("card"), "other": F.col("other")}
    daily = {"all": "d_all", "card": "d_card", "other": "d_other"}
    totals = {"all": "t_all", "card": "t_card", "other": "t_other"}
    events = kpi.key_day_events(df, "k", "day", flags, lo, hi, daily, totals)
    got = [(r.kind, r.Metrics, r.key_date) for r in events.collect()]

    def holds(name, row):
        return {"all": True, "card": row[2] is True, "other": row[3] is True}[name]

    want = []
    for key in {r[0] for r in rows if r[0] is not None}:
        mine = [r for r in rows if r[0] == key and r[1] is not None]
        for name in flags:
            days_ = [r[1] for r in mine if holds(name, r)]
            want.append(("total", totals[name], min(days_) if days_ else None))
            want += [("daily", daily[name], d) for d in set(days_) if lo <= d <= hi]
    def order(x):
        return (x[0], x[1], x[2] or date.min)

    assert sorted(got, key=order) == sorted(want, key=order)
