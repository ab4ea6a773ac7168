"""Upserts into an existing ODS table: merge new rows by key, and incremental pulls by watermark.

A merge rewrites only the months it touches: those of the new rows, and those holding an old row
with one of their keys. To find the latter, only the keys of the other months are read. The new version
of the table is written with just these months, and every other month is attached to it as a
partition pointing at the previous version's files, which are immutable and outlive that version. The swap to the new version is one catalog operation,
so readers see the whole old table or the whole new one; a key whose winner changes month
leaves its old month in the same swap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shardfold.functions.temporal import TimeLike, column_type, time_lit, to_datetime
from shardfold.operators.combine import LIVE, ORIGIN_COL, tag_provenance
from shardfold.operators.dedup import latest_per_key
from shardfold.plans.jobs import to_ods
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec

PARTITION_COL = "partition_date"
WATERMARK_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("watermark", TimestampNTZType()),
        StructField("advanced_at", TimestampNTZType()),
    ]
)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_into_ods(
    lake: Lake,
    name: str,
    new_rows: DataFrame,
    spec: TableSpec,
    run_ts: dt.datetime,
    run_key: str | None = None,
    properties: Mapping[str, object] | None = None,
) -> str:
    """Upsert ``new_rows`` (staging-shaped) into ODS table ``name``, keeping the latest row per key.

    Per key the kept row is the one with the greatest version (NULL as 2017-01-01), then the best
    origin, then the newer load. ``properties`` are stored with the new version. Returns the published version.
    """
    if not spec.keys or not spec.version_col:
        raise ValueError("a merge needs key columns and a version column")
    if lake.current_version(name) is None:
        raise ValueError(f"{name} has never been published; cleanse it once before merging into it")
    columns = lake.read(name).columns
    order_cols = [c for c in columns if c not in (*spec.keys, spec.version_col, ORIGIN_COL, "ods_update_time")]
    incoming = to_ods(new_rows, spec, run_ts).select(*columns)
    return merge_rows(lake, name, incoming, spec, ["ods_update_time", *order_cols], run_key=run_key, properties=properties)


def other_months(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], known: Collection[str]) -> DataFrame:
    """The months, apart from those ``known``, in which ``existing`` has a row with a key of ``incoming``.

    Keys are compared by their hashes, which are smaller to shuffle; two keys with one hash only get a month
    rewritten that could have stayed.
    """
    key_hash = F.xxhash64(*[F.col(k).cast(existing.schema[k].dataType) for k in keys]).alias("key_hash")
    others = existing.where(~F.col(PARTITION_COL).isin(sorted(known))).select(key_hash, PARTITION_COL)
    return others.join(incoming.select(key_hash), "key_hash", "left_semi").select(PARTITION_COL).distinct()


def merge_rows(lake: Lake, name: str, incoming: DataFrame, spec: TableSpec, tie_breakers: Sequence[str], **options: object) -> str:
    """Upsert ``incoming``, which has the columns of month-partitioned table ``name`` and one row per key.

    Of rows with the same version and origin, the one with the greatest ``tie_breakers`` stays. ``options`` are those of
    :meth:`Lake.publish`.
    """
    existing = lake.read(name)
    incoming = incoming.checkpoint()
    affected = {r[PARTITION_COL] for r in incoming.select(PARTITION_COL).distinct().collect()}
    affected |= {r[PARTITION_COL] for r in other_months(existing, incoming, spec.keys, affected).collect()}
    rows = existing.where(F.col(PARTITION_COL).isin(sorted(affected))).unionByName(incoming)
    rewritten = latest_per_key(rows, spec.keys, spec.version_col, tie_breakers=tie_breakers)
    return lake.replace_partitions(name, rewritten, affected, PARTITION_COL, **options)


def current_watermark(lake: Lake, table: str, initial: TimeLike, ledger: str = "watermarks") -> dt.datetime:
    """Where the next pull of ``table`` starts, or ``initial`` before the first incremental run.

    Watermarks later than the run that stored them come from rows dated in the future and are passed over.
    """
    log = lake.maybe(ledger)
    if log is None:
        return to_datetime(initial)
    row = log.where((F.col("table_name") == table) & (F.col("watermark") <= F.col("advanced_at"))).agg(F.max("watermark").alias("w")).first()
    return row["w"] if row and row["w"] is not None else to_datetime(initial)


def incremental_pull(
    lake: Lake,
    ods_name: str,
    live: DataFrame,
    spec: TableSpec,
    run_ts: dt.datetime,
    initial_watermark: TimeLike,
    ledger: str = "watermarks",
) -> dt.datetime | None:
    """Pull live rows edited after the watermark, upsert them into the ODS, and store the new watermark.

    Rows at exactly the watermark belong to the previous load. The new watermark is the greatest
    version in the increment; it is stored only after the merge is published. If it lies after the run
    time, the greatest version up to the run time is stored too, and the next pull starts from that,
    merging the rows dated in the future again. Returns the new watermark, or None when there was
    nothing new.
    """
    watermark = current_watermark(lake, spec.name, initial_watermark, ledger)
    column = spec.version_col
    increment = tag_provenance(live.where(F.col(column) > time_lit(watermark, column_type(live, column))), LIVE)
    increment = increment.checkpoint(eager=True)
    past = F.when(F.col(column) <= time_lit(run_ts, column_type(live, column)), F.col(column))
    newest, reached = increment.agg(F.max(column), F.max(past)).first()
    if newest is None:
        return None
    merge_into_ods(lake, ods_name, increment, spec, run_ts, run_key=run_ts.strftime("%Y%m%dT%H%M%S"))
    marks = sorted({newest, reached} - {None})
    lake.append(ledger, lake.spark.createDataFrame([(spec.name, w, run_ts) for w in marks], WATERMARK_SCHEMA))
    return newest
