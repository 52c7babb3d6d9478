"""Shared report plumbing: resolving the source tables and the reporting day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from importlib import resources

from pyspark.sql import SparkSession

from memberlens.sources.tables import ShopTables, as_tables


def setup(spark: SparkSession, source, as_of: date | None = None) -> tuple[ShopTables, date]:
    """The tables of ``source`` and the reporting day (default: newest snapshot day)."""
    tables = as_tables(spark, source)
    if as_of is None:
        as_of = tables.latest_snapshot_day()
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    return tables, as_of


def end_of_day(d: date) -> datetime:
    """The last second of local day ``d``, as a zone-less local datetime."""
    return datetime.combine(d, time(23, 59, 59))


def days(n: int) -> timedelta:
    return timedelta(days=n)


def reference_sql(name: str, package: str = "memberlens.plans") -> str:
    """The DuckDB reference SQL stored beside a report, used to test the Spark plan.

    The text reads the raw tables under their own names and derives the reporting day
    the same way the reports do by default (newest snapshot day).
    """
    return (resources.files(package) / f"{name}.sql").read_text(encoding="utf-8")
