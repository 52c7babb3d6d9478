"""Local-time dates and week keys as Spark column expressions, plus their Python twins.

The shop stores instants in UTC and reads them in local time, UTC+7 (no daylight saving).
``local_ts`` turns an instant into the local wall clock without depending on the session
time zone: casting to ``timestamp_ntz`` gives the wall clock in the session zone, and the
two-argument ``convert_timezone`` moves it from the session zone to the local one.

Week keys come in three forms that reports must not mix:

* ``iso_key``         ISO year '-' ISO week, unpadded (``2019-7``),
* ``iso_key_padded``  the same with a two-digit week (``2019-07``),
* ``calendar_key``    calendar year '-' two-digit ISO week (2018-12-31 gives ``2018-01``).

Weeks start on Monday (ISO) or, for the rolling windows of the weekly reports, on Sunday.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "+07:00"
LOCAL_OFFSET = timedelta(hours=7)


def local_ts(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Local wall clock (``timestamp_ntz``) of a UTC instant."""
    return F.convert_timezone(None, F.lit(tz), ts.cast("timestamp_ntz"))


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(local_ts(ts, tz))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return local_date(ts, "+00:00")


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d)


def iso_key(d: Column) -> Column:
    """ISO year '-' ISO week, week unpadded: 2019-02-11 gives '2019-7'."""
    return F.concat(iso_year(d).cast("string"), F.lit("-"), F.weekofyear(d).cast("string"))


def iso_key_padded(d: Column) -> Column:
    """ISO year '-' two-digit ISO week: 2019-02-11 gives '2019-07'."""
    return F.concat(iso_year(d).cast("string"), F.lit("-"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def calendar_key(d: Column) -> Column:
    """Calendar year '-' two-digit ISO week: 2018-12-31 gives '2018-01'."""
    return F.concat(F.year(d).cast("string"), F.lit("-"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def sunday_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def monday_start(d: Column) -> Column:
    """The Monday on or before ``d`` (start of its ISO week)."""
    return F.trunc(d, "week")


def yymmdd(d: Column) -> Column:
    """Shard text of a date."""
    return F.date_format(d, "yyMMdd")


def shard_date(shard: Column) -> Column:
    """Date of a ``yymmdd`` shard text; null when the text is not a date."""
    return F.try_to_date(shard, "yyMMdd")


# ---- Python twins, used to fold report parameters into literals ---------------------

def py_sunday_start(d: date) -> date:
    return d - timedelta(days=(d.weekday() + 1) % 7)


def py_monday_start(d: date) -> date:
    return d - timedelta(days=d.weekday())


def py_yymmdd(d: date) -> str:
    return d.strftime("%y%m%d")


def local_day_start_utc(d: date, offset: timedelta = LOCAL_OFFSET) -> datetime:
    """The UTC instant at which local day ``d`` begins."""
    return datetime.combine(d, time(0), tzinfo=timezone.utc) - offset


def local_date_between(ts: Column, lo: date | None, hi: date | None,
                       tz: str = LOCAL_TZ, offset: timedelta = LOCAL_OFFSET) -> Column:
    """``lo <= local_date(ts) <= hi``, either bound optional.

    Besides the exact test on the local date, the same bounds are stated on the raw UTC
    instant.  Both describe the same rows, but only the raw comparison reaches the Parquet
    reader as a pushed filter, so whole row groups outside the window are skipped.
    """
    day = local_date(ts, tz)
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (ts >= F.lit(local_day_start_utc(lo, offset))) & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (ts < F.lit(local_day_start_utc(hi + timedelta(days=1), offset))) \
            & (day <= F.lit(hi))
    return cond


def window_mondays(d: Column, days_before: int = 30) -> Column:
    """Mondays ``m`` whose window ``[m - days_before, m - 1]`` contains date ``d``.

    Used to turn the range join "order date inside the 30-day window before a week" into
    an equi-join on (customer, Monday): each order row is expanded to the at most five
    Mondays that follow it within ``days_before`` days.
    """
    first = F.date_add(monday_start(d), 7)
    return F.sequence(first, F.date_add(d, days_before), F.expr("interval 7 days"))


def local_ts_between(ts: Column, lo: datetime, hi: datetime,
                     tz: str = LOCAL_TZ, offset: timedelta = LOCAL_OFFSET) -> Column:
    """``lo <= local wall clock of ts <= hi`` for zone-less local datetimes ``lo``, ``hi``.

    Stated on the raw UTC instant as well, so the range reaches the Parquet reader.
    """
    lo_utc = lo.replace(tzinfo=timezone.utc) - offset
    hi_utc = hi.replace(tzinfo=timezone.utc) - offset
    wall = local_ts(ts, tz)
    return (ts.isNotNull() & (ts >= F.lit(lo_utc)) & (ts <= F.lit(hi_utc))
            & (wall >= ntz_literal(lo)) & (wall <= ntz_literal(hi)))


def ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of any time zone setting."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
