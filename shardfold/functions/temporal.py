"""Time expressions: typed literals, version keys, month partitions and month read slices.

Month slices follow the sliced source read: with ``m`` the calendar-month difference between the
months of ``lower`` and ``upper`` (the day of ``upper`` is ignored, and ``m`` never drops below 0),
boundaries are ``b[i] = add_months(lower, i)`` at midnight for ``i = 0..m``, each computed from
``lower`` so month ends do not drift. Slice 0 is ``(1970-01-01 00:00:00, b[0]]`` and slice ``i`` is
``(b[i-1], b[i]]``. Rows that are NULL, at or before the epoch, or after ``b[m]`` fall in no slice.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType

# A missing version counts as this instant when versions are compared or partitioned.
DEFAULT_VERSION = "2017-01-01 00:00:00"
# Slice 0 opens just after this instant.
SLICE_FLOOR = "1970-01-01 00:00:00"

TimeLike = dt.datetime | dt.date | str


def to_datetime(value: TimeLike) -> dt.datetime:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]``, ``yyyy/MM/dd`` or a date/datetime into a datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip().replace("/", "-")
    return dt.datetime.fromisoformat(text)


def to_date(value: TimeLike) -> dt.date:
    return to_datetime(value).date()


def time_text(value: TimeLike) -> str:
    """Canonical literal text for a time value, with microseconds only when present."""
    moment = to_datetime(value)
    fmt = "%Y-%m-%d %H:%M:%S.%f" if moment.microsecond else "%Y-%m-%d %H:%M:%S"
    return moment.strftime(fmt)


def time_lit(value: TimeLike, dtype: DataType | str = TimestampNTZType()) -> Column:
    """A literal of the given time type.

    Literals are cast from text so that a TIMESTAMP_NTZ column is compared with a TIMESTAMP_NTZ
    literal: a session-zone TIMESTAMP literal would widen the column and block filter pushdown.
    """
    if isinstance(dtype, DateType) or dtype == "date":
        return F.lit(to_date(value).isoformat()).cast("date")
    return F.lit(time_text(value)).cast(dtype)


def column_type(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def version_key(df: DataFrame, version_col: str, default: TimeLike = DEFAULT_VERSION) -> Column:
    """The value versions are ordered and partitioned by: the version, or ``default`` when NULL."""
    return F.coalesce(F.col(version_col), time_lit(default, column_type(df, version_col)))


def month_text(moment: Column) -> Column:
    """``yyyyMM`` of a date or timestamp, read from its stored wall-clock fields."""
    return F.date_format(moment, "yyyyMM")


def month_partition(df: DataFrame, version_col: str, default: TimeLike = DEFAULT_VERSION) -> Column:
    """Month partition of each row: ``yyyyMM`` of the version, NULL versions going to ``default``'s month."""
    return month_text(version_key(df, version_col, default))


def run_text(run_ts: TimeLike | None, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The run time formatted as text; the current time when no run time is given."""
    moment = F.current_timestamp() if run_ts is None else time_lit(run_ts)
    return F.date_format(moment, fmt)


def run_month(run_ts: TimeLike | None) -> Column:
    """``yyyyMM`` of the run, for tables without a version column."""
    return run_text(run_ts, "yyyyMM")


def in_range(value: Column, start: Column | None, end: Column | None) -> Column | None:
    """``start <= value < end``; None (keep everything) when either bound is absent."""
    if start is None or end is None:
        return None
    return (value >= start) & (value < end)


# ---------------------------------------------------------------------------------------------
# Month slices


def slice_count(lower: TimeLike, upper: TimeLike) -> int:
    """Number of boundaries after the first: months from lower's month to upper's, at least 0."""
    lo, hi = to_date(lower), to_date(upper)
    return max(0, (hi.year * 12 + hi.month) - (lo.year * 12 + lo.month))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month addition that clamps to the month's last day, like Spark's ``add_months``."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def slice_boundaries(lower: TimeLike, upper: TimeLike) -> list[dt.datetime]:
    """Boundaries ``b[0..m]`` at midnight."""
    lo = to_date(lower)
    return [to_datetime(add_months(lo, i)) for i in range(slice_count(lower, upper) + 1)]


def month_slice(value: Column, lower: TimeLike, upper: TimeLike, dtype: DataType = TimestampNTZType()) -> Column:
    """0-based slice index of ``value``, NULL when no slice covers it.

    Closed form instead of a chain of comparisons: the boundary that falls in the value's own
    month is ``b[k]`` with ``k`` the month difference from ``lower``; the value belongs to slice
    ``k`` when it is at or before that boundary, else to slice ``k + 1``, and everything before
    ``b[0]`` belongs to slice 0. Cost is constant per row whatever the number of slices.
    """
    lo = to_date(lower)
    k = (F.year(value) * 12 + F.month(value)) - F.lit(lo.year * 12 + lo.month)
    boundary = F.add_months(F.lit(lo.isoformat()).cast("date"), k).cast(dtype)
    index = F.greatest(F.when(value <= boundary, k).otherwise(k + 1), F.lit(0))
    # Covered values never pass b[m], so the index never exceeds m.
    return F.when(covered_by_slices(value, lower, upper, dtype), index.cast("int"))


def covered_by_slices(value: Column, lower: TimeLike, upper: TimeLike, dtype: DataType = TimestampNTZType()) -> Column:
    """True for values some slice covers: ``1970-01-01 00:00:00 < value <= b[m]``."""
    last = slice_boundaries(lower, upper)[-1]
    return (value > time_lit(SLICE_FLOOR, dtype)) & (value <= time_lit(last, dtype))


def slice_table(spark: SparkSession, lower: TimeLike, upper: TimeLike, dtype: DataType = TimestampNTZType()) -> DataFrame:
    """One row per slice: ``slice``, ``slice_start`` (exclusive) and ``slice_end`` (inclusive).

    Built with ``add_months`` on Spark so the bounds come from the same arithmetic as
    :func:`month_slice`.
    """
    lo = F.lit(to_date(lower).isoformat()).cast("date")
    i = F.col("id").cast("int")
    return spark.range(slice_count(lower, upper) + 1).select(
        i.alias("slice"),
        F.when(i == 0, time_lit(SLICE_FLOOR, dtype))
        .otherwise(F.add_months(lo, i - 1).cast(dtype))
        .alias("slice_start"),
        F.add_months(lo, i).cast(dtype).alias("slice_end"),
    )


def jdbc_time(value: dt.datetime) -> str:
    """JDBC timestamp escape, understood by every JDBC driver."""
    return "{ts '" + value.strftime("%Y-%m-%d %H:%M:%S") + "'}"


def slice_predicates(quoted_col: str, lower: TimeLike, upper: TimeLike, include_remainder: bool = False) -> list[str]:
    """One WHERE clause per slice for a parallel JDBC read; each row matches at most one clause.

    With ``include_remainder`` a last clause reads what no slice covers (NULL, at or before the
    epoch, after the last boundary), so a backfill can be made complete.
    """
    bounds = [to_datetime(SLICE_FLOOR)] + slice_boundaries(lower, upper)
    clauses = [
        f"{quoted_col} > {jdbc_time(a)} AND {quoted_col} <= {jdbc_time(b)}"
        for a, b in zip(bounds[:-1], bounds[1:])
    ]
    if include_remainder:
        clauses.append(
            f"{quoted_col} IS NULL OR {quoted_col} <= {jdbc_time(bounds[0])} OR {quoted_col} > {jdbc_time(bounds[-1])}"
        )
    return clauses


def months_between_inclusive(first: TimeLike, last: TimeLike) -> list[str]:
    """``yyyyMM`` labels from ``first``'s month to ``last``'s month inclusive."""
    a, b = to_date(first), to_date(last)
    start, stop = a.year * 12 + a.month - 1, b.year * 12 + b.month - 1
    return [f"{i // 12:04d}{i % 12 + 1:02d}" for i in range(start, stop + 1)]


def month_sequence(spark: SparkSession, first: TimeLike, last: TimeLike) -> DataFrame:
    """One row per calendar month (``month`` as ``yyyyMM``, ``month_index`` 0-based), on Spark."""
    a = to_date(first)
    n = len(months_between_inclusive(first, last))
    start = F.lit(dt.date(a.year, a.month, 1).isoformat()).cast("date")
    return spark.range(n).select(
        F.col("id").cast("int").alias("month_index"),
        month_text(F.add_months(start, F.col("id").cast("int"))).alias("month"),
    )


def ensure_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")
