"""Nightly loads that bring only what is new since the last one.

How far a table was loaded is stored with the published version of its ODS table. Rows and progress
therefore change in the same step: a run that stops anywhere can be repeated, and loads nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.plans.jobs import Consolidation, counted, counted_rows, for_each_table, to_ods
from shardfold.plans.upsert import PARTITION_COL, merge_into_ods
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec

#: Stored with each version: the run it was loaded by, and how many source rows that run brought.
LOADED_UNTIL, LOADED_ROWS = "shardfold.loaded_until", "shardfold.loaded_rows"

#: Rows of a table that arrived at its sources after one run and up to another; None means from the start.
Arrivals = Callable[[TableSpec, dt.datetime | None, dt.datetime], DataFrame]


def loaded_until(lake: Lake, name: str) -> tuple[dt.datetime | None, int]:
    """The last run that table ``name`` was loaded by, and the source rows it brought."""
    version = lake.current_version(name)
    stored = lake.properties(version) if version else {}
    if LOADED_UNTIL not in stored:
        return None, 0
    return dt.datetime.fromisoformat(stored[LOADED_UNTIL]), int(stored[LOADED_ROWS])


def append_into_ods(lake: Lake, name: str, new_rows: DataFrame, spec: TableSpec, run_ts: dt.datetime, **options: object) -> str:
    """Add ``new_rows`` (staging-shaped) to ODS table ``name``, repeats included, by rewriting only their months."""
    existing = lake.read(name)
    new = to_ods(new_rows, spec, run_ts).select(*existing.columns)
    months = [r[0] for r in new.select(PARTITION_COL).distinct().collect()]
    rows = existing.where(F.col(PARTITION_COL).isin(months)).unionByName(new)
    return lake.replace_partitions(name, rows, months, PARTITION_COL, **options)


def load_new_rows(ctx: Consolidation, arrivals: Arrivals) -> DataFrame:
    """Bring every manifest table's ODS up to the run time with the rows that arrived since its last load.

    Tables with keys and a version are upserted, tables without keys appended to. A table with keys but no
    version has nothing to tell new rows by; it is replaced from all its rows. Tables already loaded by this run or a
    later one are left alone. Returns ``run_time``, ``table_name``, ``loaded_rows`` and ``ods_rows``.
    """

    def load(spec: TableSpec) -> tuple:
        name = ctx.ods_name(spec.name)
        since, loaded = loaded_until(ctx.lake, name)
        if since is None or since < ctx.run_ts:
            since = since if spec.version_col or not spec.keys else None
            rows, seen = counted(arrivals(spec, since, ctx.run_ts))
            ctx.lake.publish(ctx.staging_name(spec.name), rows, run_key=ctx.run_key, job="load_new_rows")
            loaded = counted_rows(seen)
            staged = ctx.lake.read(ctx.staging_name(spec.name))
            progress = {LOADED_UNTIL: ctx.run_ts.isoformat(), LOADED_ROWS: loaded}
            if since is None:
                ods = to_ods(staged, spec, ctx.run_ts)
                ctx.lake.publish(name, ods, partition_by=[PARTITION_COL], run_key=ctx.run_key, properties=progress)
            elif not loaded:
                ctx.lake.set_properties(ctx.lake.current_version(name), progress)
            else:
                add = merge_into_ods if spec.keys else append_into_ods
                add(ctx.lake, name, staged, spec, ctx.run_ts, run_key=ctx.run_key, properties=progress)
        return ctx.run_ts, spec.name, loaded, ctx.lake.row_count(name)

    return ctx.spark.createDataFrame(
        for_each_table(ctx, load), "run_time timestamp_ntz, table_name string, loaded_rows bigint, ods_rows bigint"
    )
