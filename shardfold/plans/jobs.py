"""End-to-end jobs: pull into staging, cleanse into the ODS, audit counts, and the nightly run.

Each table is one set of Spark jobs planned from its manifest entry. Staging row counts are
taken with ``DataFrame.observe`` during the write itself: the staging write has no shuffle, so
each partition's rows are counted once, by the task whose result is committed. Counts behind a
shuffle are read back from the committed table instead. Writes go through :class:`~shardfold.sources.lake.Lake`, which publishes a new
version only after it has been written completely; ledger rows are appended last, so a
stopped run leaves either no trace of a table or a finished, recorded table. Rerunning with
the same run time skips finished tables and completes a publish that was written but not
swapped in.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shardfold.functions.temporal import (
    month_partition,
    months_between_inclusive,
    run_month,
    run_text,
    time_lit,
    to_datetime,
)
from shardfold.operators.combine import LIVE, ORIGIN_COL, project_to_target, tag_provenance
from shardfold.operators.counts import range_condition, skip_completed, skip_completed_today
from shardfold.operators.dedup import keep_by_rule
from shardfold.plans.manifest import require_valid
from shardfold.plans.staging import StagingParts, build_staging, staging_parts
from shardfold.sources.files import ParquetFolder
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec

PULL_LEDGER_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("finished_at", TimestampNTZType())]
)
CLEANSE_LEDGER_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("elapsed_ms", LongType()), StructField("run_date", DateType())]
)
AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("layer", StringType()),
        StructField("range_start", TimestampNTZType()),
        StructField("range_end", TimestampNTZType()),
        StructField("source_count", LongType()),
        StructField("target_count", LongType()),
        StructField("checked_at", TimestampNTZType()),
    ]
)
PULL_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("live_rows", LongType()),
        StructField("archive_rows", LongType()),
        StructField("staged_rows", LongType()),
    ]
)
RESUMABLE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("skipped", BooleanType()),
        StructField("live_rows", LongType()),
        StructField("archive_rows", LongType()),
        StructField("staged_rows", LongType()),
    ]
)
CLEANSE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("skipped", BooleanType()),
        StructField("staged_rows", LongType()),
        StructField("ods_rows", LongType()),
        StructField("partitions", LongType()),
    ]
)
NIGHTLY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("staged_rows", LongType()),
        StructField("ods_rows", LongType()),
        StructField("partitions", LongType()),
        StructField("audit_count", LongType()),
    ]
)
VERIFY_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("source_count", LongType()),
        StructField("observed_count", LongType()),
        StructField("written_count", LongType()),
        StructField("matched", BooleanType()),
    ]
)


@dataclass
class Consolidation:
    """Everything one run needs: sources, registry, manifest, target lake and the run clock.

    ``sources`` is a folder of tables, or ``plans.separate.SeparateSources`` for shards and archives stored apart.
    """

    spark: SparkSession
    sources: ParquetFolder
    pairs: DataFrame
    specs: list[TableSpec]
    lake: Lake
    run_ts: dt.datetime
    staging_prefix: str = "stg_"
    ods_prefix: str = "ods_"
    pull_ledger: str = "pull_ledger"
    cleanse_ledger: str = "cleanse_ledger"
    keywords: tuple[str, ...] = field(default=())
    target_layouts: dict[str, StructType] = field(default_factory=dict)
    parallelism: int = 1
    _ledger_lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @property
    def run_key(self) -> str:
        return self.run_ts.strftime("%Y%m%dT%H%M%S")

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    def staging_name(self, table: str) -> str:
        return f"{self.staging_prefix}{table}"

    def ods_name(self, table: str) -> str:
        return f"{self.ods_prefix}{table}"

    def manifest_frame(self) -> DataFrame:
        return self.spark.createDataFrame([(s.name,) for s in self.specs], "name string")

    def record(self, ledger: str, row: DataFrame) -> None:
        """Append a ledger row; appends to one table are serialised across table threads."""
        with self._ledger_lock:
            self.lake.append(ledger, row)


def for_each_table(ctx: Consolidation, work: Callable[[TableSpec], tuple]) -> list[tuple]:
    """Run ``work`` for every manifest entry and return the results in manifest order.

    With ``parallelism > 1`` tables run as concurrent Spark jobs from a thread pool, so small
    tables do not leave the cluster idle while a large one finishes (use the FAIR scheduler to
    share executors evenly). Every started table runs to its end; the first error is raised
    afterwards, so no table is left half-recorded.
    """
    if ctx.parallelism <= 1:
        return [work(spec) for spec in ctx.specs]
    with ThreadPoolExecutor(max_workers=ctx.parallelism, thread_name_prefix="table") as pool:
        futures = [pool.submit(work, spec) for spec in ctx.specs]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]


def counted(df: DataFrame | None) -> tuple[DataFrame | None, Observation | None]:
    if df is None:
        return None, None
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def counted_rows(obs: Observation | None) -> int:
    return 0 if obs is None else int(obs.get["rows"])


def _stage(ctx: Consolidation, spec: TableSpec, parts: StagingParts, job: str) -> tuple[int, int]:
    live, live_obs = counted(parts.live)
    archive, archive_obs = counted(parts.archive)
    staged = StagingParts(live, archive).union()
    ctx.lake.publish(ctx.staging_name(spec.name), staged, run_key=ctx.run_key, job=job)
    return counted_rows(live_obs), counted_rows(archive_obs)


def pull_tables(ctx: Consolidation) -> DataFrame:
    """Stage every manifest table without a provenance tag, replacing one staging table each.

    The manifest is validated first; an entry that fails any check stops the job before it
    writes. Sources with a slice column are read in month slices.
    """
    require_valid(ctx.spark, ctx.sources, ctx.pairs, ctx.specs)

    def pull(spec: TableSpec) -> tuple:
        parts = staging_parts(ctx.sources, ctx.pairs, spec, tagged=False, sliced=True)
        live, archive = _stage(ctx, spec, parts, "pull_tables")
        return (spec.name, live, archive, live + archive)

    return ctx.spark.createDataFrame(for_each_table(ctx, pull), PULL_SCHEMA)


def _done_names(ctx: Consolidation, remaining: DataFrame) -> set[str]:
    left = {r["name"] for r in remaining.collect()}
    return {s.name for s in ctx.specs} - left


def pull_resumable(ctx: Consolidation) -> DataFrame:
    """Stage tagged rows, skipping tables already in the pull ledger, recording each success.

    A table whose name is in the ledger (exact match, any date) is left untouched. After each
    staged table is published, one ``(table_name, finished_at)`` row is appended; a failed
    write publishes nothing and records nothing.
    """
    require_valid(ctx.spark, ctx.sources, ctx.pairs, ctx.specs)
    ledger = ctx.lake.maybe(ctx.pull_ledger)
    done = _done_names(ctx, skip_completed(ctx.manifest_frame(), ledger))

    def pull(spec: TableSpec) -> tuple:
        if spec.name in done:
            return (spec.name, True, None, None, None)
        stg = ctx.staging_name(spec.name)
        if ctx.lake.recover(stg, ctx.run_key, "pull_resumable"):
            counts = ctx.lake.read(stg).agg(
                F.count_if(F.col(ORIGIN_COL) == LIVE).alias("live"), F.count(F.lit(1)).alias("all")
            ).first()
            live, archive = int(counts["live"]), int(counts["all"] - counts["live"])
        else:
            parts = staging_parts(ctx.sources, ctx.pairs, spec, tagged=True, sliced=True)
            live, archive = _stage(ctx, spec, parts, "pull_resumable")
        ctx.record(ctx.pull_ledger, ctx.spark.createDataFrame([(spec.name, ctx.run_ts)], PULL_LEDGER_SCHEMA))
        return (spec.name, False, live, archive, live + archive)

    return ctx.spark.createDataFrame(for_each_table(ctx, pull), RESUMABLE_SCHEMA)


def to_ods(df: DataFrame, spec: TableSpec, run_ts: dt.datetime | None) -> DataFrame:
    """The cleanse transform: keep rows by the key rule, stamp the load time (now, if None), derive the month."""
    missing = [c for c in (*spec.keys, *([spec.version_col] if spec.version_col else [])) if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: unknown key or version column(s) {missing}")
    kept = keep_by_rule(df, spec.keys, spec.version_col)
    stamped = kept.withColumn("ods_update_time", run_text(run_ts))
    month = month_partition(kept, spec.version_col) if spec.version_col else run_month(run_ts)
    return stamped.withColumn("partition_date", month)


def target_layout(ctx: Consolidation, spec: TableSpec) -> StructType | None:
    """The ODS layout new rows must take: a configured one, else the existing table's, else none.

    An existing ODS table keeps its columns across rebuilds; staging columns it lacks are left
    out, and a target column with no staging source fails the table before anything is written.
    """
    if spec.name in ctx.target_layouts:
        return ctx.target_layouts[spec.name]
    ods_name = ctx.ods_name(spec.name)
    return ctx.lake.read(ods_name).schema if ctx.lake.exists(ods_name) else None


def cleanse_tables(
    ctx: Consolidation,
    staging: Callable[[TableSpec], DataFrame] | None = None,
    skip_finished: bool = True,
) -> DataFrame:
    """Load each staging table into its month-partitioned ODS table, logging finished tables.

    Tables with a cleanse-ledger row of the same name on the run date are skipped. Each ODS
    table is replaced as a whole, in the layout of :func:`target_layout`; months absent from the
    new rows vanish. ``staging`` supplies
    a table's staging rows (default: the staging table in the lake).
    """
    staging = staging or (lambda spec: ctx.lake.read(ctx.staging_name(spec.name)))
    done: set[str] = set()
    if skip_finished:
        ledger = ctx.lake.maybe(ctx.cleanse_ledger)
        done = _done_names(ctx, skip_completed_today(ctx.manifest_frame(), ledger, ctx.run_date))

    def planned(spec: TableSpec) -> tuple[str, DataFrame, DataFrame]:
        # A finished version may be recovered only if it was made from the staging rows read now.
        job = f"cleanse {ctx.lake.current_version(ctx.staging_name(spec.name))}"
        source = staging(spec)
        ods = to_ods(source, spec, ctx.run_ts)
        layout = target_layout(ctx, spec)
        return job, source, ods if layout is None else project_to_target(ods, layout, ctx.keywords)

    # Every pending table is planned, and so checked, before any is written.
    plans = {spec.name: planned(spec) for spec in ctx.specs if spec.name not in done}

    def cleanse(spec: TableSpec) -> tuple:
        if spec.name in done:
            return (spec.name, True, None, None, None)
        began = time.monotonic()
        ods_name = ctx.ods_name(spec.name)
        job, source, ods = plans[spec.name]
        if not ctx.lake.recover(ods_name, ctx.run_key, job):
            ctx.lake.publish(ods_name, ods, partition_by=["partition_date"], run_key=ctx.run_key, job=job)
        # Counted from the inputs and the committed table rather than observed mid-plan: rows
        # observed before a shuffle would be counted again if a lost executor's map stage re-ran.
        staged_rows, ods_rows = source.count(), ctx.lake.read(ods_name).count()
        partitions = len(ctx.lake.partitions(ods_name))
        elapsed = int((time.monotonic() - began) * 1000)
        ctx.record(
            ctx.cleanse_ledger, ctx.spark.createDataFrame([(spec.name, elapsed, ctx.run_date)], CLEANSE_LEDGER_SCHEMA)
        )
        return (spec.name, False, staged_rows, ods_rows, partitions)

    return ctx.spark.createDataFrame(for_each_table(ctx, cleanse), CLEANSE_SCHEMA)


def layer_condition(df: DataFrame, spec: TableSpec, start, end, partitioned: bool):
    """The audit predicate for one layer; None (count everything) without a version column."""
    if not spec.version_col:
        return None
    condition = range_condition(df, spec.version_col, start, end)
    if partitioned and "partition_date" in df.columns:
        # Rows of [start, end) live in the months from start's to end's; NULL versions never count.
        months = months_between_inclusive(start, end)
        condition = condition & F.col("partition_date").between(months[0], months[-1])
    return condition


def _count(df: DataFrame, condition) -> int:
    return (df if condition is None else df.where(condition)).count()


def audit_counts(ctx: Consolidation, layer: str, start, end, checked_at: dt.datetime | None = None) -> DataFrame:
    """Count each table's rows in ``[start, end)`` at ``layer`` (``staging`` or ``ods``) and log them.

    Tables without a version column are counted whole and log NULL bounds. On the staging layer
    the sources (live plus registered archive rows, unsliced) are counted by the same rule; on
    the ODS layer the range also prunes month partitions. Tables already logged for this check
    time are not logged again, so a rerun appends nothing twice.
    """
    checked_at = checked_at or ctx.run_ts
    log = f"audit_{layer}"
    existing = ctx.lake.maybe(log)
    logged: set[str] = set()
    if existing is not None:
        logged = {
            r["table_name"]
            for r in existing.where(F.col("checked_at") == time_lit(checked_at)).select("table_name").distinct().collect()
        }
    staging_layer = layer == "staging"

    def audit(spec: TableSpec) -> tuple | None:
        if spec.name in logged:
            return None
        name = ctx.staging_name(spec.name) if staging_layer else ctx.ods_name(spec.name)
        target = ctx.lake.read(name)
        target_count = _count(target, layer_condition(target, spec, start, end, partitioned=not staging_layer))
        source_count = None
        if staging_layer:
            sources = build_staging(ctx.sources, ctx.pairs, spec, tagged=False, sliced=False)
            source_count = _count(sources, layer_condition(sources, spec, start, end, partitioned=False))
        bounded = spec.version_col is not None
        return (
            spec.name,
            layer,
            _as_datetime(start) if bounded else None,
            _as_datetime(end) if bounded else None,
            source_count,
            target_count,
            checked_at,
        )

    rows = [r for r in for_each_table(ctx, audit) if r is not None]
    appended = ctx.spark.createDataFrame(rows, AUDIT_SCHEMA)
    if rows:
        ctx.lake.append(log, appended)
    return appended


def _as_datetime(value) -> dt.datetime:
    return to_datetime(value)


def nightly_consolidation(ctx: Consolidation, audit_start, audit_end) -> DataFrame:
    """Pull, cleanse and audit the whole manifest, each stage finishing before the next.

    Cleanse reads the staging tables the pull wrote, so what slicing left out stays out. Every
    stage is resumable, so rerunning after a stop redoes only unfinished tables.
    """
    pull_resumable(ctx)
    cleanse_tables(ctx)
    audit_counts(ctx, "ods", audit_start, audit_end)
    audit = ctx.lake.read("audit_ods").where(F.col("checked_at") == time_lit(ctx.run_ts))
    audit_by_table = {r["table_name"]: r["target_count"] for r in audit.collect()}

    def summary(spec: TableSpec) -> tuple:
        staged = ctx.lake.read(ctx.staging_name(spec.name)).count()
        ods = ctx.lake.read(ctx.ods_name(spec.name)).count()
        partitions = len(ctx.lake.partitions(ctx.ods_name(spec.name)))
        return (spec.name, staged, ods, partitions, audit_by_table.get(spec.name))

    out = for_each_table(ctx, summary)
    return ctx.spark.createDataFrame(out, NIGHTLY_SCHEMA)


def pull_and_verify(
    spark: SparkSession, live: DataFrame, lake: Lake, table: str, shard_col: str = "shard_no", run_key: str | None = None
) -> DataFrame:
    """Stage a table's tagged live dump in full, then reconcile source, observed and written counts.

    Per-shard source counts and the observed count come from the same immutable snapshot as the
    write; the written count is read back from the published table. A mismatch is reported in
    ``matched``, never raised.
    """
    tagged, obs = counted(tag_provenance(live, LIVE))
    name = f"stg_{table}"
    lake.publish(name, tagged, run_key=run_key)
    observed = counted_rows(obs)
    written = lake.read(name).count()
    per_shard = (
        live.groupBy(F.col(shard_col).cast("string").alias("source"))
        .agg(F.count(F.lit(1)).alias("source_count"))
        .collect()
    )
    rows = [(r["source"], r["source_count"], None, None, None) for r in sorted(per_shard, key=lambda r: r["source"])]
    total = sum(r[1] for r in rows)
    rows.append(("total", total, observed, written, total == observed == written))
    return spark.createDataFrame(rows, VERIFY_SCHEMA)


def pending_tables(manifest: DataFrame, pull_ledger: DataFrame | None, cleanse_ledger: DataFrame | None, run_date) -> DataFrame:
    """Per manifest table: whether pull and cleanse still have to run on ``run_date``.

    Ledger names match exactly; repeated ledger rows count once; a missing ledger is empty.
    """
    names = manifest.select(F.col("name").alias("table_name"))
    spark = manifest.sparkSession
    empty = spark.createDataFrame([], "table_name string")
    pulled = (pull_ledger.select("table_name") if pull_ledger is not None else empty).distinct()
    today = (
        cleanse_ledger.where(F.col("run_date") == time_lit(run_date, "date")).select("table_name")
        if cleanse_ledger is not None
        else empty
    ).distinct()
    flagged = (
        names.join(pulled.withColumn("__p", F.lit(True)), "table_name", "left")
        .join(today.withColumn("__c", F.lit(True)), "table_name", "left")
    )
    return flagged.select(
        "table_name",
        F.coalesce("__p", F.lit(False)).alias("pulled"),
        F.coalesce("__c", F.lit(False)).alias("cleansed_today"),
        (~F.coalesce("__p", F.lit(False))).alias("pull_pending"),
        (~F.coalesce("__c", F.lit(False))).alias("cleanse_pending"),
    )
