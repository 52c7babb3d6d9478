"""Streaming restarts, the current-orders table and schema checks."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from memberlens.plans import kpi, loads, members, orders, quality, runs, trials
from memberlens.plans.common import days
from memberlens.plans.loads import CurrentOrders
from memberlens.sources.tables import SchemaMismatch, ShopTables
from memberlens.streaming import jobs


def test_stream_restart_does_not_double_count(spark, small_dir, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    first = sorted(jobs.stream_trial_joins_daily(spark, small_dir, state).collect())
    again = sorted(jobs.stream_trial_joins_daily(spark, small_dir, state).collect())
    batch = sorted(trials.trial_joins_daily(spark, small_dir).select("local_date", "trials")
                   .collect())
    assert first == again == batch


def test_streamed_files_in_any_batching(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "tables")
    os.makedirs(src)
    for name in ("member_snapshot",):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), src)
    regs = spark.read.parquet(os.path.join(small_dir, "trial_registration.parquet"))
    regs.repartition(5, "id").write.parquet(os.path.join(src, "trial_registration.parquet"))
    state = os.path.join(scratch_dir, "state")
    got = sorted(jobs.stream_trial_joins_daily(spark, src, state, max_files_per_trigger=2)
                 .collect())
    batch = sorted(trials.trial_joins_daily(spark, small_dir).select("local_date", "trials")
                   .collect())
    assert got == batch


def test_upsert_shard_by_shard_equals_all_at_once(spark, small_dir, scratch_dir):
    t = ShopTables(spark, small_dir)
    shards = sorted(r[0] for r in t.shop_order.select("shard").distinct().collect())[-6:]
    part = t.shop_order.where(F.col("shard").isin(*shards))
    table = CurrentOrders(spark, os.path.join(scratch_dir, "stepwise"))
    for shard in reversed(shards):
        table.merge(part.where(F.col("shard") == shard), {shard: 1})
    table.merge(part.where(F.col("shard") == shards[0]), {shards[0]: 1})   # merged twice
    once = CurrentOrders(spark, os.path.join(scratch_dir, "once"))
    once.merge(part, dict.fromkeys(shards, 1))
    a, b = table.read(), once.read()
    assert a.count() == b.count() == part.select("entity_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert table.merged_shards() == dict.fromkeys(shards, 1)


def test_upsert_rerun_keeps_table(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "current")
    first = loads.order_upsert_latest(spark, small_dir, folder).count()
    second = loads.order_upsert_latest(spark, small_dir, folder).count()
    assert first == second


def test_upsert_takes_late_rows_and_survives_a_stop(spark, small_dir, scratch_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "shop_order.parquet"))
    late = orders.where("entity_id % 2 = 0")
    source, folder = os.path.join(scratch_dir, "shop_order.parquet"), os.path.join(scratch_dir, "current")
    orders.where("entity_id % 2 = 1").write.parquet(source)
    # A row without a key, made up for the test.
    orders.limit(1).withColumn("entity_id", F.lit(None).cast("long")).write.mode("append").parquet(source)
    t = ShopTables(spark, small_dir, paths={"shop_order": source})
    # What a merge leaves behind that stopped after its first write.
    orders.limit(3).write.parquet(os.path.join(folder, "quarantine", "v=1"))
    loads.order_upsert_latest(spark, t, folder)
    assert CurrentOrders(spark, folder).quarantined().count() == 1
    late.write.mode("append").parquet(source)
    t = ShopTables(spark, small_dir, paths={"shop_order": source})
    table = loads.order_upsert_latest(spark, t, folder)
    clean = loads.order_upsert_latest(spark, small_dir, os.path.join(scratch_dir, "clean"))
    assert table.exceptAll(clean).count() == clean.exceptAll(table).count() == 0


def test_weekly_run_takes_up_a_stopped_one(spark, small_dir, scratch_dir):
    stopped = os.path.join(scratch_dir, "as_of=2019-06-30", "weekly_active_by_plan", "run=stopped")
    os.makedirs(stopped)
    first = sorted(runs.weekly_reports_run(spark, small_dir, output_dir=scratch_dir).collect())
    assert stopped not in [row.path for row in first]
    assert sorted(runs.weekly_reports_run(spark, small_dir, output_dir=scratch_dir).collect()) == first


def test_schema_mismatch_fails(spark, small_dir, scratch_dir):
    bad = os.path.join(scratch_dir, "shop_order.parquet")
    (spark.read.parquet(os.path.join(small_dir, "shop_order.parquet"))
     .withColumn("customer_id", F.col("customer_id").cast("string")).write.parquet(bad))
    t = ShopTables(spark, small_dir, paths={"shop_order": bad})
    with pytest.raises(SchemaMismatch):
        loads.order_shard_load(spark, t, "190101", "191231")


def test_any_file_without_a_column_fails(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "shop_order.parquet"))
    days = [row[0] for row in rows.select("shard").distinct().orderBy("shard").limit(3).collect()]
    path = os.path.join(scratch_dir, "shop order.parquet")
    for day in days:
        columns = ["shard", *["customer_id"] * (day == days[2])]
        rows.where(F.col("shard") == day).drop(*columns).coalesce(1).write.parquet(f"{path}/shard={day}")
    t = ShopTables(spark, small_dir, paths={"shop_order": path})
    for infer in ("true", "false"):
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", infer)
        found = loads.order_shard_load(spark, t, days[0], days[1])
        wanted = rows.where(F.col("shard") <= days[1]).select(found.columns)
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
        with pytest.raises(SchemaMismatch):
            loads.order_shard_load(spark, t, days[0], days[2])


def test_weekly_orders_read_the_stored_movement(spark, small_dir, scratch_dir):
    t = ShopTables(spark, small_dir)
    day = t.latest_snapshot_day()
    members.subscriber_movement_weekly(spark, t)
    report = sorted(orders.weekly_orders_per_subscriber_all(spark, t).collect(), key=str)
    members.store_movement(t, day, members.movement(t, day).withColumn("qty", F.col("qty") + 1000))
    changed = sorted(orders.weekly_orders_per_subscriber_all(spark, t).collect(), key=str)
    assert sum(r.total_active_subs or 0 for r in changed) > sum(r.total_active_subs or 0 for r in report)
    members.subscriber_movement_weekly(spark, t)
    assert sorted(orders.weekly_orders_per_subscriber_all(spark, t).collect(), key=str) == report


def test_weekly_orders_follow_a_changed_snapshot(spark, small_dir, scratch_dir):
    snapshot = spark.read.parquet(os.path.join(small_dir, "member_snapshot.parquet"))
    path = os.path.join(scratch_dir, "member_snapshot.parquet")
    snapshot.coalesce(1).write.parquet(path)

    def active() -> int:
        t = ShopTables(spark, small_dir, paths={"member_snapshot": path})
        return sum(r.total_active_subs or 0 for r in orders.weekly_orders_per_subscriber_all(spark, t).collect())

    before = active()
    # As many members again, made up for the test.
    (snapshot.withColumn("customer_id", F.col("customer_id") + 10**9)
     .withColumn("cus_backend_id", F.col("cus_backend_id") + 10**9).write.mode("append").parquet(path))
    assert active() == 2 * before > 0


def test_upsert_takes_an_export_written_anew(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "shop_order.parquet"))
    source, folder = os.path.join(scratch_dir, "shop_order.parquet"), os.path.join(scratch_dir, "current")
    rows.write.partitionBy("shard").parquet(source)
    first = loads.order_upsert_latest(spark, ShopTables(spark, small_dir, paths={"shop_order": source}), folder)
    day = first.groupBy("shard").count().orderBy(F.desc("count")).first().shard
    kept = sorted(first.where(F.col("shard") != day).collect(), key=str)
    # The same rows with another status that sorts before the old ones, made up for the test.
    anew = spark.read.parquet(f"{source}/shard={day}").withColumn("status", F.lit("anew"))
    anew = spark.createDataFrame(anew.collect(), anew.schema)  # read in full before its files go
    anew.write.mode("overwrite").parquet(f"{source}/shard={day}")
    t = ShopTables(spark, small_dir, paths={"shop_order": source})
    second = loads.order_upsert_latest(spark, t, folder)
    assert {r.status for r in second.where(F.col("shard") == day).collect()} == {"anew"}
    assert sorted(second.where(F.col("shard") != day).collect(), key=str) == kept
    version = CurrentOrders(spark, folder).version()
    loads.order_upsert_latest(spark, t, folder)
    assert CurrentOrders(spark, folder).version() == version


def test_streamed_upsert_goes_on_after_a_stop(spark, small_dir, scratch_dir, monkeypatch):
    path, state = os.path.join(scratch_dir, "shop_order.parquet"), os.path.join(scratch_dir, "state")
    spark.read.parquet(os.path.join(small_dir, "shop_order.parquet")).repartition(4, "entity_id").write.parquet(path)
    t = ShopTables(spark, small_dir, paths={"shop_order": path})
    merge, merged = CurrentOrders.merge, []

    def stops_once(self, rows, shards=None):
        if len(merged) == 2:
            merged.append(None)
            raise RuntimeError("stopped for the test")
        merged.append(merge(self, rows, shards))

    monkeypatch.setattr(CurrentOrders, "merge", stops_once)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.stream_order_upsert(spark, t, state, max_files_per_trigger=1)
    found = jobs.stream_order_upsert(spark, t, state, max_files_per_trigger=1)
    assert merged.count(None) == 1 and len(merged) == 5  # no file was merged twice
    expected = loads.order_upsert_latest(spark, small_dir).select(found.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_backfill_builds_days_without_a_text_again(spark, small_dir, scratch_dir):
    t = ShopTables(spark, small_dir)
    last = t.latest_snapshot_day()
    first = runs.daily_kpi_backfill(spark, t, last, last, scratch_dir).collect()
    # What a run leaves behind that stopped between the sheet and its text.
    stopped = os.path.join(scratch_dir, "run=stopped", "sheet")
    kpi.daily_sheet_range(t, last - days(1), last - days(1)).write.parquet(stopped)
    both = sorted(runs.daily_kpi_backfill(spark, t, last - days(1), last, scratch_dir).collect())
    assert [row.report_date for row in both] == [last - days(1), last] and both[1:] == first
    assert both[0].metrics == spark.read.parquet(stopped).count()


def test_rows_without_keys_are_set_aside(spark, small_dir, scratch_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "shop_order.parquet"))
    path = os.path.join(scratch_dir, "shop_order.parquet")
    bad = orders.limit(5).withColumn("entity_id", F.lit(None).cast("long"))  # made up for the test
    orders.unionByName(bad).write.parquet(path)
    for _ in range(2):
        quality.order_shard_quality(spark, ShopTables(spark, small_dir, paths={"shop_order": path}), scratch_dir)
    aside = os.path.join(scratch_dir, "shop_order")
    assert [spark.read.parquet(os.path.join(aside, run)).exceptAll(bad).count() for run in os.listdir(aside)] == [0, 0]
    assert spark.read.parquet(aside).count() == 10


def test_merge_rewrites_only_touched_blocks(spark, small_dir, scratch_dir):
    t = ShopTables(spark, small_dir)
    shards = sorted(r[0] for r in t.shop_order.select("shard").distinct().collect())
    folder = os.path.join(scratch_dir, "blocks")
    table = CurrentOrders(spark, folder, block_ids=500)      # several blocks on small data
    table.merge(t.shop_order, dict.fromkeys(shards, 1))
    first = table.read()
    blocks = {r[0] for r in first.select(F.expr("entity_id div 500")).distinct().collect()}
    assert len(blocks) > 1
    # A later export touching one block: a changed status on one order, written as a
    # newer shard (made up for the test).
    one = first.orderBy("entity_id").limit(1).withColumn("status", F.lit("changed")) \
        .withColumn("shard", F.lit("991231"))
    target = one.collect()[0]["entity_id"] // 500
    v = table.merge(one, {"991231": 1})
    written = {int(n.split("=")[1]) for n in os.listdir(os.path.join(folder, "data", f"v={v}"))
               if n.startswith("block=")}
    assert written == {target}
    after = table.read()
    assert after.count() == first.count()
    assert after.where(F.col("status") == "changed").count() == 1
    assert after.exceptAll(first).count() == 1 and first.exceptAll(after).count() == 1
    # A merge stopped before its manifest leaves the table as it was.
    os.makedirs(os.path.join(folder, "manifest", f"v={v + 1}"))
    assert table.version() == v and table.read().count() == first.count()
