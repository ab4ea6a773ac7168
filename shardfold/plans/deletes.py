"""Taking records deleted at the source out of an ODS table that is loaded incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.temporal import version_key
from shardfold.operators.combine import LIVE, ORIGIN_COL
from shardfold.plans.jobs import to_ods
from shardfold.plans.upsert import PARTITION_COL, key_match
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec


def apply_source_deletes(
    lake: Lake, name: str, live: DataFrame, archive: DataFrame, spec: TableSpec, run_ts: dt.datetime, run_key: str | None = None
) -> DataFrame:
    """Remove from ODS table ``name`` the live rows whose key ``live`` no longer has, and report them.

    If ``archive`` (staging-shaped) has the key, its latest row takes the place, in that row's own month. Only
    months that lose or gain a row are rewritten, and all in one swap; rows of other keys keep every value.
    Returns the key columns, ``change`` (`removed` or `restored`), ``old_version`` and ``new_version``, NULL
    versions as their default. A second run finds nothing to do. An empty ``live`` is refused, since a
    source that could not be read would look like one that deleted everything.
    """
    if live.isEmpty():
        raise ValueError(f"{name}: the live source has no rows; nothing is deleted")
    ods = lake.read(name)
    keys = list(spec.keys)
    held = ods.where(F.col(ORIGIN_COL) == LIVE).select(
        *keys, version_key(ods, spec.version_col).alias("old_version"), F.col(PARTITION_COL).alias("old_month")
    )
    gone = held.join(live.select(*keys), key_match(held, live, keys), "left_anti").checkpoint()
    back = to_ods(archive.join(gone, key_match(archive, gone, keys), "left_semi"), spec, run_ts).checkpoint()
    affected = sorted(r[0] for r in gone.select("old_month").union(back.select(PARTITION_COL)).distinct().collect())
    if affected:
        old = ods.where(F.col(PARTITION_COL).isin(affected))
        stays = old.join(gone, key_match(old, gone, keys), "left_anti")
        lake.replace_partitions(name, stays.unionByName(back.select(*ods.columns)), affected, PARTITION_COL, run_key=run_key)
    new = back.select(F.struct(*keys).alias("restored"), version_key(back, spec.version_col).alias("new_version"))
    found = gone.join(new, F.struct(*keys) == F.col("restored"), "left")
    change = F.when(F.col("restored").isNull(), "removed").otherwise("restored").alias("change")
    return found.select(*keys, change, "old_version", "new_version")
