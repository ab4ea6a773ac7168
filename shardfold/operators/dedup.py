"""Keeping one row per composite key.

Plan shape: one hash exchange on the key, then a sort and a window filtered to the first row.
Spark inserts a partial ``WindowGroupLimit`` before the exchange, so each map task already keeps
only its best row per key; a key holding a third of all rows therefore ships at most one row per
map task instead of its whole group. NULL key parts group together, as in SQL grouping.

Ties: after the version (NULL counted as ``default_version``) and the origin (live before
archive), remaining ties go to the row whose other columns are greatest in column order with
NULLs lowest. Any tied row would be a valid answer; a fixed rule makes the
output independent of input order and partitioning, and re-running it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.temporal import DEFAULT_VERSION, TimeLike, ensure_columns, version_key
from shardfold.operators.combine import ORIGIN_COL

ALL = "all"


def _tie_columns(df: DataFrame, used: Sequence[str], tie_breakers: Sequence[str] | str | None) -> list[Column]:
    if tie_breakers is None:
        return []
    names = [c for c in df.columns if c not in used] if tie_breakers == ALL else list(tie_breakers)
    return [F.col(f"`{c}`").desc_nulls_last() for c in names]


def _first_per_key(df: DataFrame, keys: Sequence[str], order: list[Column]) -> DataFrame:
    rank = "__rank"
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    *,
    default_version: TimeLike = DEFAULT_VERSION,
    origin_col: str | None = ORIGIN_COL,
    tie_breakers: Sequence[str] | str | None = ALL,
) -> DataFrame:
    """The newest whole row per key; a NULL version counts as ``default_version``.

    ``version_col`` keeps its stored value (NULL stays NULL). Deduplication spans the whole
    input, not one month.
    """
    ensure_columns(df, [*keys, version_col])
    order = [version_key(df, version_col, default_version).desc()]
    used = [*keys]
    if origin_col and origin_col in df.columns:
        order.append(F.col(origin_col).desc_nulls_last())
        used.append(origin_col)
    order += _tie_columns(df, used, tie_breakers)
    return _first_per_key(df, keys, order)


def one_per_key(df: DataFrame, keys: Sequence[str], *, tie_breakers: Sequence[str] | str | None = ALL) -> DataFrame:
    """One whole row per key when a table has keys but no version column.

    With ``tie_breakers=None`` any row is kept (``dropDuplicates``, a hash aggregate with
    map-side combine); the default picks a fixed row so reruns agree.
    """
    ensure_columns(df, keys)
    if tie_breakers is None:
        return df.dropDuplicates(list(keys))
    order = _tie_columns(df, keys, tie_breakers) or [F.lit(1)]
    return _first_per_key(df, keys, order)


def keep_by_rule(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str | None,
    *,
    default_version: TimeLike = DEFAULT_VERSION,
    origin_col: str | None = ORIGIN_COL,
) -> DataFrame:
    """The cleanse rule: latest per key with a version, one per key without, all rows without keys."""
    if not keys:
        return df
    if version_col:
        return latest_per_key(df, keys, version_col, default_version=default_version, origin_col=origin_col)
    return one_per_key(df, keys)
