"""Every report with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from memberlens.plans import  loads, orders
from memberlens.plans.common import reference_sql
from memberlens.streaming import jobs as streams
from tests.compare import assert_same_rows

STREAMS = {
    "stream_trial_joins_daily": streams.stream_trial_joins_daily,
    "stream_landing_visits": streams.stream_landing_visits,
    "stream_delivery_ontime": streams.stream_delivery_ontime,
}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        found.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_batch_sql(spark, small_dir, name):
    df = STREAMS[name](spark, small_dir)
    assert_same_rows(df, reference_sql(name, "memberlens.streaming"), small_dir)
