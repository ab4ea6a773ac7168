"""A cleanse that sets aside rows with impossible edit times.

A row dated in the future beats every real version of its record, now and in all later loads. Such rows
go to a quarantine table, whole and with the reason, and the ODS is built from the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.temporal import column_type, time_lit
from shardfold.plans.jobs import Consolidation, for_each_table, to_ods
from shardfold.plans.upsert import PARTITION_COL
from shardfold.sources.registry import TableSpec

FUTURE, EARLY = "future", "early"
#: Versions up to here stand for an unknown time.
EPOCH = dt.datetime(1970, 1, 1)


def quarantine_name(table: str) -> str:
    return f"quarantine_{table}"


def cleanse_with_quarantine(ctx: Consolidation, staging: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Rebuild the ODS of every versioned manifest table from the rows whose version is possible.

    A version after the run time or up to ``EPOCH`` is not; a NULL version is. Each table's quarantine is replaced
    by the rows set aside now, so a rerun keeps none twice. Returns per table ``staged_rows``, ``future_rows``,
    ``early_rows`` and ``ods_rows``, and for tables with keys ``corrected_keys``, which a future row would have
    hidden, and ``lost_keys``, of which every row was set aside.
    """

    def cleanse(spec: TableSpec) -> tuple | None:
        if not spec.version_col:
            return None
        rows = staging(spec)
        version, dtype = F.col(spec.version_col), column_type(rows, spec.version_col)
        reason = F.when(version > time_lit(ctx.run_ts, dtype), FUTURE).when(version <= time_lit(EPOCH, dtype), EARLY)
        aside, name = quarantine_name(spec.name), ctx.ods_name(spec.name)
        ctx.lake.publish(aside, rows.withColumn("reason", reason).where("reason is not null"), run_key=ctx.run_key)
        ods = to_ods(rows.where(reason.isNull()), spec, ctx.run_ts)
        ctx.lake.publish(name, ods, partition_by=[PARTITION_COL], run_key=ctx.run_key)
        future = F.col("reason") == FUTURE
        set_aside = ctx.lake.read(aside)
        counts = set_aside.agg(F.count_if(future), F.count_if(~future)).first()
        corrected = lost = None
        if spec.keys:
            # The ODS has one row for every key that kept any, so only keys in quarantine are looked up.
            keys = F.struct(*spec.keys)
            kept = ctx.lake.read(name).select(keys.alias("kept"))
            hit = set_aside.groupBy(keys.alias("key")).agg(F.max(future).alias("future")).join(kept, F.col("key") == F.col("kept"), "left")
            has_row = F.col("kept").isNotNull()
            corrected, lost = hit.agg(F.count_if(F.col("future") & has_row), F.count_if(~has_row)).first()
        return spec.name, rows.count(), *counts, ctx.lake.read(name).count(), corrected, lost

    return ctx.spark.createDataFrame(
        [row for row in for_each_table(ctx, cleanse) if row],
        "table_name string, staged_rows bigint, future_rows bigint, early_rows bigint, ods_rows bigint, corrected_keys bigint, lost_keys bigint",
    )
