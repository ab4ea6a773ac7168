"""Bringing an ODS table up to date with rows it should have seen, without rebuilding it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.temporal import DEFAULT_VERSION, version_key
from shardfold.operators.combine import ORIGIN_COL
from shardfold.operators.dedup import latest_per_key
from shardfold.plans.jobs import to_ods
from shardfold.plans.upsert import PARTITION_COL, key_match
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec

MISSING, STALE = "missing", "stale"


def outdated_keys(ods: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest of ``rows`` for each key that ``ods`` lacks or holds in an older version.

    Columns are those of ``rows``, then ``problem`` (`missing` or `stale`), ``old_version`` and ``new_version``
    with NULL versions as their default, and ``old_month``. Of equal versions a live row is newer than an archived one; other ties
    are no problem.
    """
    best = latest_per_key(rows, spec.keys, spec.version_col, default_version=DEFAULT_VERSION)
    best = best.withColumn("new_version", version_key(rows, spec.version_col))
    held = ods.select(
        *(F.col(key).alias(f"held_{key}") for key in spec.keys),
        version_key(ods, spec.version_col).alias("old_version"),
        F.col(ORIGIN_COL).alias("old_origin"),
        F.col(PARTITION_COL).alias("old_month"),
    )
    same = F.lit(True)
    for key in spec.keys:
        same &= F.col(key).eqNullSafe(F.col(f"held_{key}"))
    later = (F.col("new_version") > F.col("old_version")) | (
        (F.col("new_version") == F.col("old_version")) & (F.col(ORIGIN_COL) > F.col("old_origin"))
    )
    problem = F.when(F.col("old_month").isNull(), MISSING).when(later, STALE)
    found = best.join(held, same, "left").withColumn("problem", problem).where("problem is not null")
    return found.select(*rows.columns, "problem", "old_version", "new_version", "old_month")


def repair_ods(
    lake: Lake, name: str, rows: DataFrame, spec: TableSpec, run_ts: dt.datetime, run_key: str | None = None
) -> DataFrame:
    """Put into ODS table ``name`` what it lacks of ``rows`` (staging-shaped), and report the keys repaired.

    ``rows`` may be all of the staging rows, or only those that an earlier load passed over. Months
    without a repaired key keep their files; rows of other keys keep every value. Returns the key
    columns, ``problem``, ``old_version`` and ``new_version``; a second repair returns nothing.
    """
    ods = lake.read(name)
    found = outdated_keys(ods, rows, spec).checkpoint()
    new = to_ods(found, spec, run_ts)
    months = new.select(PARTITION_COL).union(found.select("old_month").where("old_month is not null")).distinct()
    affected = sorted(r[0] for r in months.collect())
    if affected:
        old = ods.where(F.col(PARTITION_COL).isin(affected))
        untouched = old.join(found, key_match(old, found, spec.keys), "left_anti")
        repaired = untouched.unionByName(new.select(*ods.columns))
        lake.replace_partitions(name, repaired, affected, PARTITION_COL, run_key=run_key)
    return found.select(*spec.keys, "problem", "old_version", "new_version")
