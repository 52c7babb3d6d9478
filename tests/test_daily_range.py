"""The daily sheet of a range of days, built in one plan, equals the one-day sheets."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from memberlens.plans import kpi
from memberlens.plans.common import setup
from tests.conftest import data_dir


def _rows(df):
    return sorted((r["Metrics"], None if r["num"] is None else round(r["num"], 9))
                  for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_equals_days(spark, folder):
    source = data_dir(folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    _, last = setup(spark, source)
    first = last - timedelta(days=3)
    ranged = kpi.daily_kpi_range(spark, source, first, last).cache()
    assert {r[0] for r in ranged.select("report_date").distinct().collect()} == {
        first + timedelta(days=i) for i in range(4)}
    for i in range(4):
        day = first + timedelta(days=i)
        one = kpi.daily_kpi_report(spark, source, day)
        assert _rows(ranged.where(ranged.report_date == day)) == _rows(one), day
    ranged.unpersist()


def test_range_default_is_the_last_seven_days(spark):
    source = data_dir("sf0.001")
    _, last = setup(spark, source)
    got = {r[0] for r in kpi.daily_kpi_range(spark, source).select("report_date").distinct().collect()}
    assert got == {last - timedelta(days=i) for i in range(7)}
