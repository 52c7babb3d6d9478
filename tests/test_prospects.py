"""Chances of joining on customers whose joining was not seen, and places over several tasks."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from memberlens.functions.dates import local_date
from memberlens.operators.ranking import numbered
from memberlens.plans import prospects
from tests.tables import write_tables
from tests.test_lifecycle import DAY, placed, subscription


@pytest.mark.parametrize("as_of", [date(2019, 4, 5), date(2019, 5, 20)])
def test_chances_tell_who_joins(spark, as_of):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = prospects.membership_prospects(spark, folder, as_of).collect()
    joined = {r.customer_id: r.day for r in spark.read.parquet(f"{folder}/member_subscription.parquet")
              .groupBy("customer_id").agg(F.min(local_date(F.col("created_at"))).alias("day")).collect()}
    assert rows and all(0 < row.chance < 1 and joined.get(row.customer_id, as_of) >= as_of for row in rows)
    came = {row.customer_id for row in rows if joined.get(row.customer_id, date.max) < as_of + timedelta(days=30)}
    share = len(came) / len(rows)
    loss = -sum(math.log(row.chance if row.customer_id in came else 1 - row.chance) for row in rows) / len(rows)
    same = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert len(came) >= 100 and loss <= 0.9 * same
    order = sorted(rows, key=lambda row: (-row.chance, row.customer_id))
    assert [row.place for row in order] == [*range(1, len(rows) + 1)]


def test_without_joining_all_chances_are_equal(spark, scratch_dir):
    orders = [placed(k, k % 5, -40) for k in range(10)] + [placed(20, 7, 0), placed(21, None, -3)]
    folder = write_tables(spark, scratch_dir, {"shop_order": orders + orders[:4], "member_subscription": [subscription(1, 3, -90, -60)]})
    rows = sorted(prospects.membership_prospects(spark, folder, DAY).collect())
    assert [(row.customer_id, row.place) for row in rows] == [(0, 1), (1, 2), (2, 3), (4, 4)]
    assert len({row.chance for row in rows}) == 1 and 0 < rows[0].chance < 1


def test_places_go_on_from_task_to_task(spark):
    rows = spark.range(0, 5000, numPartitions=7).withColumn("score", F.col("id") * 7919 % 100)
    found = numbered(rows, [F.desc("score"), F.asc("id")], "place").collect()
    assert [row.id for row in sorted(found, key=lambda row: row.place)] == [row.id for row in sorted(found, key=lambda row: (-row.score, row.id))]
    assert sorted(row.place for row in found) == [*range(1, 5001)]
