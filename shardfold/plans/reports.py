"""Named consolidation reports over a folder of source tables.

Each report takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` files: live dumps
``<T>_live``, archive rows ``<T>_arch``, the raw ``archive_registry`` and the ``load_manifest``
(see the README for the layout). Parameters that a run would set (tables, ranges, run time)
are keyword arguments with the defaults of the nightly run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shardfold.functions.temporal import month_partition as month_of_version
from shardfold.functions.temporal import run_month, run_text, time_lit
from shardfold.operators import counts, dedup, profiling, sketches, slicing
from shardfold.operators.combine import (
    ARCHIVE,
    LIVE,
    ORIGIN_COL,
    align_schema,
    archive_schemas_for,
    consolidate as consolidate_modes,
    project_to_target as project_columns,
    tag_provenance as tag,
    union_archives as registered_archives,
)
from shardfold.plans import manifest as manifest_checks
from shardfold.plans.jobs import pending_tables as pending, to_ods
from shardfold.plans.staging import build_staging, staging_parts
from shardfold.session import scratch_path
from shardfold.sources.catalog import register_table, since_counts, table_layout
from shardfold.sources.files import ParquetFolder
from shardfold.sources.registry import TableSpec, read_manifest, registry_pairs

RUN_TS = dt.datetime(2019, 7, 2, 3, 0, 0)
AUDIT_START, AUDIT_END = "2018-01-01 00:00:00", "2019-01-01 00:00:00"


# -- shared inputs ------------------------------------------------------------------------------


def folder(spark: SparkSession, root: str) -> ParquetFolder:
    return ParquetFolder(spark, root)


def pairs_of(src: ParquetFolder) -> DataFrame:
    return registry_pairs(src.table("archive_registry"))


def specs_of(src: ParquetFolder) -> list[TableSpec]:
    return read_manifest(src.table("load_manifest"))


def spec_of(src: ParquetFolder, table: str) -> TableSpec:
    for spec in specs_of(src):
        if spec.name == table:
            return spec
    raise KeyError(f"{table!r} is not in the manifest")


def staging_of(src: ParquetFolder, table: str, *, mode: str = "3") -> DataFrame:
    """Tagged, unsliced staging rows of ``table`` (live '1' plus registered archives '0')."""
    spec = TableSpec(name=table, mode=mode)
    return build_staging(src, pairs_of(src), spec, tagged=True, sliced=False)


def manifest_staging(src: ParquetFolder, spec: TableSpec) -> DataFrame:
    return build_staging(src, pairs_of(src), spec, tagged=True, sliced=False)


# -- sources and registry -----------------------------------------------------------------------


def archive_registry_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (schema, table) pairs of the archive registry."""
    return pairs_of(folder(spark, root))


def union_archives(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """Rows of every archive schema registered for ``table``, aligned to its live columns."""
    src = folder(spark, root)
    return registered_archives(src.archive(table), pairs_of(src), table, src.live(table).schema)


def consolidate(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """The table consolidated in each mode (1 live, 2 archive, 3 both), tagged, with the mode."""
    src = folder(spark, root)
    pairs = pairs_of(src)
    runs = []
    for mode in ("1", "2", "3"):
        parts = staging_parts(src, pairs, TableSpec(name=table, mode=mode), tagged=True, sliced=False)
        rows = consolidate_modes(mode, lambda p=parts: p.live, lambda p=parts: p.archive)
        runs.append(rows.withColumn("mode", F.lit(mode)))
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def tag_provenance(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Every live and archive row of ``table`` with its origin tag."""
    src = folder(spark, root)
    live = tag(src.live(table), LIVE).select("adj_no", ORIGIN_COL)
    archive = tag(src.archive(table), ARCHIVE).select("adj_no", ORIGIN_COL)
    return live.unionByName(archive)


def align_archive_schema(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Every archive row of ``table`` (all schemas) shaped to the live columns."""
    src = folder(spark, root)
    return align_schema(src.archive(table), src.live(table).schema)


TARGET_LAYOUT = StructType(
    [
        StructField("adj_no", StringType()),
        StructField("locno", StringType()),
        StructField("comment_", StringType()),
        StructField("status", StringType()),
        StructField("edittm", TimestampNTZType()),
    ]
)
# Words the ODS layer cannot use as column names, so targets carry them with an underscore.
RESERVED_WORDS = ("comment", "order", "datetime")


def project_to_target(spark: SparkSession, root: str, table: str = "adj_head", target: StructType = TARGET_LAYOUT) -> DataFrame:
    """Staging rows projected to a target layout, keyword-renamed columns read from their bare names."""
    return project_columns(folder(spark, root).live(table), target, RESERVED_WORDS)


# -- keys and versions --------------------------------------------------------------------------


def latest_per_key(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """The newest whole row per key across live and archive copies."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return dedup.latest_per_key(staging_of(src, table), spec.keys, spec.version_col)


def one_per_key(spark: SparkSession, root: str, table: str = "work_team") -> DataFrame:
    """One whole live row per key for a table without a version column."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return dedup.one_per_key(src.live(table), spec.keys)


def partition_month_counts(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """ODS rows per month partition, split by live and archive origin."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    kept = dedup.latest_per_key(staging_of(src, table), spec.keys, spec.version_col)
    return kept.groupBy(month_of_version(kept, spec.version_col).alias("partition_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ORIGIN_COL) == LIVE).cast("bigint").alias("live_rows"),
        F.count_if(F.col(ORIGIN_COL) == ARCHIVE).cast("bigint").alias("archive_rows"),
    )


def stale_partition_check(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Months of an archive-only ODS against a full rebuild, flagging months a refresh removes."""
    src = folder(spark, root)
    spec = spec_of(src, table)

    def months(staging: DataFrame, label: str) -> DataFrame:
        kept = dedup.latest_per_key(staging, spec.keys, spec.version_col)
        return kept.groupBy(month_of_version(kept, spec.version_col).alias("partition_date")).agg(
            F.count(F.lit(1)).alias(label)
        )

    old = months(staging_of(src, table, mode="2"), "old_rows")
    new = months(staging_of(src, table, mode="3"), "new_rows")
    both = old.join(new, "partition_date", "full_outer")
    old_rows = F.coalesce("old_rows", F.lit(0)).cast("bigint")
    new_rows = F.coalesce("new_rows", F.lit(0)).cast("bigint")
    return both.select(
        "partition_date",
        old_rows.alias("old_rows"),
        new_rows.alias("new_rows"),
        ((old_rows > 0) & (new_rows == 0)).alias("vanishes"),
    )


def duplicate_key_report(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """Staging keys with more than one row: rows, versions, origins and exact copies."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return profiling.duplicate_key_report(staging_of(src, table), spec.keys, spec.version_col)


def exact_duplicate_rows(spark: SparkSession, root: str, table: str = "cancel_log_live") -> DataFrame:
    """Whole rows repeated exactly in a keyless log, with their number of copies."""
    return profiling.exact_duplicate_rows(folder(spark, root).table(table))


def shard_key_overlap(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Keys on more than one live shard and whether their copies disagree."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return profiling.shard_key_overlap(src.live(table), spec.keys, spec.version_col)


def live_archive_overlap(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Keys held live and in registered archives, with the origin the latest-version rule keeps."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return profiling.live_archive_overlap(staging_of(src, table), spec.keys, spec.version_col)


def version_tie_report(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """Keys whose surviving row is not fixed by version and origin."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return profiling.version_tie_report(staging_of(src, table), spec.keys, spec.version_col)


def null_key_part_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows with NULL in each key column of each keyed manifest table."""
    src = folder(spark, root)
    parts = [
        profiling.null_key_parts(manifest_staging(src, spec), spec.keys).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in specs_of(src)
        if spec.keys
    ]
    return _union(parts)


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct key tuples per keyed manifest table (HyperLogLog++, 1% standard error)."""
    src = folder(spark, root)
    parts = [
        sketches.approx_distinct_keys(manifest_staging(src, spec), spec.keys).select(
            F.lit(spec.name).alias("table_name"), "est_keys"
        )
        for spec in specs_of(src)
        if spec.keys
    ]
    return _union(parts)


def approx_version_quantiles(spark: SparkSession, root: str, table: str = "adj_dtl_live", column: str = "edittm") -> DataFrame:
    """Deciles of a table's version timestamps, for placing read-slice boundaries."""
    return sketches.approx_quantiles(folder(spark, root).table(table), column)


# -- schemas and origins ------------------------------------------------------------------------


def schema_drift_report(spark: SparkSession, root: str, tables: Sequence[str] = ("adj_head", "adj_dtl")) -> DataFrame:
    """Per column of each live/archive pair: live and archive types and the drift status."""
    src = folder(spark, root)
    parts = [
        profiling.schema_drift(spark, src.live(t).schema, src.archive(t).schema, exclude=("arch_schema",)).select(
            F.lit(t).alias("table_name"), "*"
        )
        for t in tables
    ]
    return _union(parts)


def archive_schema_counts(spark: SparkSession, root: str, tables: Sequence[str] = ("adj_head", "adj_dtl")) -> DataFrame:
    """Archive rows per table and schema, flagging schemas the registry does not list for the table."""
    src = folder(spark, root)
    pairs = pairs_of(src)
    parts = [
        profiling.archive_schema_counts(src.archive(t), pairs, t).select(F.lit(t).alias("table_name"), "*") for t in tables
    ]
    return _union(parts)


def daily_change_counts(spark: SparkSession, root: str, table: str = "adj_dtl_live") -> DataFrame:
    """Live rows per calendar day of their edit time and per shard."""
    return profiling.daily_change_counts(folder(spark, root).table(table), "edittm", ("shard_no",))


def back_dated_edits(spark: SparkSession, root: str, tables: Sequence[str] = ("adj_head_live", "adj_dtl_live")) -> DataFrame:
    """Rows edited before their creation, per table and month of creation."""
    src = folder(spark, root)
    parts = [profiling.back_dated_edits(src.table(t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return _union(parts)


# -- time ---------------------------------------------------------------------------------------


def row_count(spark: SparkSession, root: str, table: str = "adj_dtl_live", column: str = "edittm",
              start: str = AUDIT_START, end: str = AUDIT_END) -> DataFrame:
    """Rows of a table in full and within ``[start, end)``."""
    return counts.row_count(folder(spark, root).table(table), column, start, end)


def filter_time_range(spark: SparkSession, root: str, table: str = "cancel_log_live", column: str = "edittm",
                      start: str = AUDIT_START, end: str = AUDIT_END) -> DataFrame:
    """Rows in ``[start, end)`` (case A) beside every row (case B, end absent)."""
    df = folder(spark, root).table(table)
    bounded = counts.filter_time_range(df, column, start, end).withColumn("case", F.lit("A"))
    unbounded = counts.filter_time_range(df, column, start, None).withColumn("case", F.lit("B"))
    return bounded.unionByName(unbounded)


def filter_since(spark: SparkSession, root: str, table: str = "adj_head_live", column: str = "edittm",
                 since: str = "2019-01-01 12:00:00") -> DataFrame:
    """Rows changed at or after ``since``, flagged with whether they are strictly after it."""
    df = folder(spark, root).table(table)
    kept = counts.filter_since(df, column, since, inclusive=True)
    strict = F.col(column) > time_lit(since, df.schema[column].dataType)
    return kept.select("adj_no", "shard_no", column, strict.alias("strict"))


def stamp_load_time(spark: SparkSession, root: str, table: str = "cancel_log_live",
                    run_ts: dt.datetime = dt.datetime(2019, 7, 2, 3, 0, 0, 654321)) -> DataFrame:
    """Rows stamped with the load time to the second."""
    df = folder(spark, root).table(table)
    return df.select("bill_no", "edittm", run_text(run_ts).alias("ods_update_time"))


def month_partition(spark: SparkSession, root: str, table: str = "adj_dtl_arch", column: str = "edittm") -> DataFrame:
    """Rows with their month partition derived from the version column."""
    df = folder(spark, root).table(table)
    return df.select("stockadj_no", column, month_of_version(df, column).alias("partition_date"))


def run_month_partition(spark: SparkSession, root: str, table: str = "work_team_live", run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Rows of a table without a version column, all in the month of the run."""
    return folder(spark, root).table(table).select("team_no", run_month(run_ts).alias("partition_date"))


def month_slices(spark: SparkSession, root: str, table: str = "adj_dtl_live", column: str = "edittm",
                 lower: str = "2019-01-01", upper: str = "2019-03-20") -> DataFrame:
    """Each row labelled with the month slice a sliced read gives it (NULL when none covers it)."""
    df = folder(spark, root).table(table)
    return slicing.label_slices(df, column, lower, upper).select("stockadj_no", column, "slice")


def month_slice_profile(spark: SparkSession, root: str, table: str = "adj_dtl") -> DataFrame:
    """Rows per month slice of the table's manifest slicing, empty and uncovered slices included."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    lower, upper = spec.bounds()
    return slicing.slice_profile(src.live(table), spec.slice_col, lower, upper)


def sliced_read_loss(spark: SparkSession, root: str) -> DataFrame:
    """Rows a month-sliced pull loses, per manifest table, source and reason."""
    src = folder(spark, root)
    pairs = pairs_of(src)
    parts = []
    for spec in specs_of(src):
        if not spec.sliced:
            continue
        lower, upper = spec.bounds()
        sides = staging_parts(src, pairs, spec, tagged=False, sliced=False)
        for source, df in (("live", sides.live), ("archive", sides.archive)):
            if df is None:
                continue
            loss = slicing.slice_loss(df, spec.slice_col, lower, upper)
            parts.append(loss.select(F.lit(spec.name).alias("table_name"), F.lit(source).alias("source"), "*"))
    return _union(parts)


def balanced_month_slices(spark: SparkSession, root: str, table: str = "adj_dtl_live", column: str = "edittm",
                          start: str = "2016-01-01", end: str = "2019-07-01", parts: int = 10) -> DataFrame:
    """Consecutive month slices within a row budget of ``ceil(N / parts)``."""
    return slicing.balanced_month_slices(folder(spark, root).table(table), column, start, end, parts)


# -- ledgers and manifest -----------------------------------------------------------------------


def skip_completed(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows never recorded in the pull ledger."""
    src = folder(spark, root)
    return counts.skip_completed(src.table("load_manifest"), src.maybe("pull_ledger"))


def skip_completed_today(spark: SparkSession, root: str, run_date: dt.date = RUN_TS.date()) -> DataFrame:
    """Manifest rows not recorded in the cleanse ledger on the run date."""
    src = folder(spark, root)
    return counts.skip_completed_today(src.table("load_manifest"), src.maybe("cleanse_ledger"), run_date)


def pending_tables(spark: SparkSession, root: str, run_date: dt.date = RUN_TS.date()) -> DataFrame:
    """Per manifest table: whether pull and cleanse still have to run."""
    src = folder(spark, root)
    return pending(src.table("load_manifest"), src.maybe("pull_ledger"), src.maybe("cleanse_ledger"), run_date)


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest entry checked against its sources and the registry."""
    src = folder(spark, root)
    return manifest_checks.validate_manifest(spark, src, pairs_of(src), specs_of(src))


def layer_reconcile(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Per manifest table: source rows, staged rows, distinct keys and ODS rows, and whether they agree.

    Three jobs per table: the sources counted together in one labelled union, staged rows and
    distinct keys from one aggregation on the key (NULL parts equal), and the ODS count.
    """
    src = folder(spark, root)
    pairs = pairs_of(src)
    rows = []
    for spec in specs_of(src):
        sides = staging_parts(src, pairs, spec, tagged=False, sliced=False)
        frames = {k: v for k, v in (("live", sides.live), ("archive", sides.archive)) if v is not None}
        source_rows = sum(r["rows"] for r in counts.labelled_counts(frames).collect())
        staging = build_staging(src, pairs, spec, tagged=True, sliced=False)
        if spec.keys:
            per_key = staging.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("n"))
            totals = per_key.agg(F.sum("n").alias("staged"), F.count(F.lit(1)).alias("keys")).first()
            staged_rows, distinct_keys = int(totals["staged"] or 0), int(totals["keys"])
        else:
            staged_rows, distinct_keys = staging.count(), None
        ods_rows = to_ods(staging, spec, run_ts).count()
        expected = distinct_keys if spec.keys else staged_rows
        rows.append((spec.name, source_rows, staged_rows, distinct_keys, ods_rows,
                     staged_rows == source_rows and ods_rows == expected))
    return spark.createDataFrame(
        rows,
        "table_name string, source_rows bigint, staged_rows bigint, distinct_keys bigint, ods_rows bigint, consistent boolean",
    )


# -- catalog and SQL ----------------------------------------------------------------------------


def table_scan(spark: SparkSession, root: str, table: str = "adj_dtl_arch") -> DataFrame:
    """The ordered columns and types of a source registered as a catalog table; no rows are read."""
    database = f"shardfold_sources_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, "sources-db")
    qualified = register_table(spark, database, table, folder(spark, root).path(table), database_location=location)
    return table_layout(spark, qualified)


def jdbc_view_query(spark: SparkSession, root: str, table: str = "cancel_log_live",
                    since: str = "2019-01-01 00:00:00") -> DataFrame:
    """A source exposed as a view, with SQL counting rows edited after ``since``."""
    return since_counts(spark, folder(spark, root).table(table), table, "edittm", since)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def current_versions(spark: SparkSession, root: str, table: str = "adj_dtl", run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The ODS rows of one table: newest version per key, stamped, with its month partition."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return to_ods(manifest_staging(src, spec), spec, run_ts)


# Versions that stand for "unknown" or "forever" in the sources rather than real edit times.
SENTINEL_VERSIONS = ("1900-01-01 00:00:00", "1970-01-01 00:00:00", "2099-12-31 00:00:00")


def sentinel_version_report(spark: SparkSession, root: str, sentinels: Sequence[str] = SENTINEL_VERSIONS) -> DataFrame:
    """Per versioned manifest table, source and sentinel version: rows carrying it and rows the cleanse keeps.

    Sentinels decide dedup winners (a 2099 version beats every real edit) and fall outside read
    slices, so they are worth watching before a load.
    """
    src = folder(spark, root)
    parts = []
    for spec in specs_of(src):
        if not spec.version_col:
            continue
        staging = manifest_staging(src, spec)
        kept = dedup.keep_by_rule(staging, spec.keys, spec.version_col)
        sources = [s for s, modes in (("live", "13"), ("archive", "23")) if spec.mode in modes]
        counted = profiling.sentinel_counts(staging, kept, spec.version_col, sentinels, sources)
        parts.append(counted.select(F.lit(spec.name).alias("table_name"), "*"))
    return _union(parts)


def archive_only_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per keyed manifest table with archives and per registered schema: keys found in no live row."""
    src = folder(spark, root)
    pairs = pairs_of(src)
    parts = []
    for spec in specs_of(src):
        if not spec.keys or spec.mode not in ("2", "3"):
            continue
        archive = src.archive(spec.name)
        schemas = archive_schemas_for(pairs, spec.name)
        registered = archive.join(schemas, archive["arch_schema"] == schemas["_schema"], "left_semi")
        only = profiling.archive_only_keys(src.live(spec.name), registered, spec.keys)
        parts.append(only.select(F.lit(spec.name).alias("table_name"), "arch_schema", F.col("keys").cast("bigint"), "rows"))
    return _union(parts)


def column_profile(
    spark: SparkSession,
    root: str,
    live: Sequence[str] = ("adj_head", "adj_dtl", "cancel_log", "work_team"),
    archived: Sequence[str] = ("adj_head", "adj_dtl"),
) -> DataFrame:
    """Rows, NULLs and distinct values of every column, per live table and per archive schema.

    Shows columns that are empty or constant in one source before its rows are consolidated.
    """
    src = folder(spark, root)
    tables = [(src.live_name(t), None) for t in live] + [(src.archive_name(t), "arch_schema") for t in archived]
    return _union([
        profiling.column_profile(src.table(name), schema_col)
        .toDF("arch_schema", "column_name", "rows", "nulls", "distinct_values")
        .select(F.lit(name).alias("table_name"), "*")
        for name, schema_col in tables
    ])
