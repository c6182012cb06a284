"""Time helpers: literals, month partitions and global recency bounds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TimeLike = "str | _dt.datetime | Column"


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from text, a datetime or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def as_of_or_now(as_of) -> Column:
    """The report time: the given ``as_of``, else the session's local time."""
    return ts_literal(as_of) if as_of is not None else F.localtimestamp()


def month_of(ts: Column) -> Column:
    """``yyyyMM`` partition value of a timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def global_max(df: DataFrame, column: str = "query_dttm", month_column: str | None = None) -> Column:
    """The maximum of a column over a whole DataFrame, as a scalar subquery.

    Catalyst runs the subquery first and compares every row with its single
    value; nothing is collected to the Python side. On a layer partitioned by
    ``month_column`` (the ``yyyyMM`` of ``column``), the maximum is looked up
    in the newest month partition only.
    """
    if month_column is None:
        return df.select(F.max(column)).scalar()
    newest_month = df.select(F.max(month_column)).scalar()
    return df.where(F.col(month_column) == newest_month).select(F.max(column)).scalar()


def since_month(bound: Column, month_column: str | None) -> Column:
    """A partition bound implied by ``ts >= bound`` on a month-partitioned layer,
    or TRUE without one. Redundant for the rows, it lets the scan skip months."""
    if month_column is None:
        return F.lit(True)
    return F.col(month_column) >= month_of(bound)
