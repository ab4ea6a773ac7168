"""Data-quality profiles of staged and source tables.

Every profile is one or two hash aggregations. Where a profile needs both per-row and per-key
figures (exact copies, tied top rows), rows are first collapsed to distinct whole rows with
their multiplicity, which a map-side partial aggregate already shrinks before the shuffle; the
per-key figures then come from a second aggregation over that much smaller input. None of them
sorts or windows a whole key group, so a key holding a third of the rows stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shardfold.functions.temporal import DEFAULT_VERSION, TimeLike, month_text, time_lit, time_text, version_key
from shardfold.operators.combine import ARCHIVE, LIVE, ORIGIN_COL, archive_schemas_for


def _q(name: str):
    return F.col(f"`{name}`")


def exact_duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct whole row occurring more than once, with its number of occurrences.

    Rows are equal when every column is equal, NULL equal to NULL, text compared as stored.
    """
    cols = [_q(c) for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) >= 2)


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def duplicate_key_report(
    staging: DataFrame,
    keys: Sequence[str],
    version_col: str,
    default_version: TimeLike = DEFAULT_VERSION,
    origin_col: str = ORIGIN_COL,
) -> DataFrame:
    """Keys with more than one staging row: rows, versions, origins and exact copies."""
    distinct = _distinct_rows(staging).withColumn("__v", version_key(staging, version_col, default_version))
    per_key = distinct.groupBy(*[_q(k) for k in keys]).agg(
        F.sum("__copies").alias("rows"),
        F.count_distinct("__v").alias("versions"),
        F.sum(F.when(_q(origin_col) == LIVE, F.col("__copies")).otherwise(0)).alias("live_rows"),
        F.sum(F.when(_q(origin_col) == ARCHIVE, F.col("__copies")).otherwise(0)).alias("archive_rows"),
        F.count(F.lit(1)).alias("__distinct"),
    )
    return per_key.where(F.col("rows") > 1).select(
        *keys,
        F.col("rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("live_rows").cast("bigint"),
        F.col("archive_rows").cast("bigint"),
        (F.col("rows") - F.col("__distinct")).cast("bigint").alias("exact_copies"),
    )


def shard_key_overlap(live: DataFrame, keys: Sequence[str], version_col: str, shard_col: str = "shard_no") -> DataFrame:
    """Keys found on two or more shards, with row and version counts and whether copies disagree.

    Most keys live on one shard; a plain aggregate finds the others, and only their rows are profiled.

    ``versions`` counts distinct versions with NULL as a value of its own; ``disagree`` is true
    when the key's rows differ in any column other than the shard.
    """
    shard = _q(shard_col)
    spread = live.groupBy(*[_q(k).alias(f"__{k}") for k in keys]).agg(F.min(shard).alias("__lo"), F.max(shard).alias("__hi"))
    same = reduce(and_, [_q(k).eqNullSafe(_q(f"__{k}")) for k in keys])
    shared = live.join(spread.where("__lo < __hi"), same, "left_semi")
    others = [c for c in live.columns if c not in (*keys, shard_col)]
    body = F.struct(*[_q(c) for c in others])
    per_key = shared.groupBy(*[_q(k) for k in keys]).agg(
        F.count_distinct(shard).alias("shards"),
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(_q(version_col)) + F.max(_q(version_col).isNull().cast("int"))).alias("versions"),
        F.min(body).alias("__lo"),
        F.max(body).alias("__hi"),
    )
    return per_key.select(
        *keys,
        F.col("shards").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("disagree"),
    )


def live_archive_overlap(
    staging: DataFrame,
    keys: Sequence[str],
    version_col: str,
    default_version: TimeLike = DEFAULT_VERSION,
    origin_col: str = ORIGIN_COL,
) -> DataFrame:
    """Keys held both live and in archives: per-origin row counts and which origin the latest-version rule keeps."""
    version = version_key(staging, version_col, default_version)
    per_key = staging.groupBy(*[_q(k) for k in keys]).agg(
        F.count_if(_q(origin_col) == LIVE).alias("live_rows"),
        F.count_if(_q(origin_col) == ARCHIVE).alias("archive_rows"),
        F.max(F.when(_q(origin_col) == LIVE, version)).alias("__live"),
        F.max(F.when(_q(origin_col) == ARCHIVE, version)).alias("__archive"),
    )
    return per_key.where((F.col("live_rows") > 0) & (F.col("archive_rows") > 0)).select(
        *keys,
        F.col("live_rows").cast("bigint"),
        F.col("archive_rows").cast("bigint"),
        F.when(F.col("__live") >= F.col("__archive"), "live").otherwise("archive").alias("winner"),
    )


def version_tie_report(
    staging: DataFrame,
    keys: Sequence[str],
    version_col: str,
    default_version: TimeLike = DEFAULT_VERSION,
    origin_col: str = ORIGIN_COL,
) -> DataFrame:
    """Keys whose top rows (greatest version, then best origin) include two or more distinct whole rows."""
    distinct = _distinct_rows(staging).withColumn("__v", version_key(staging, version_col, default_version))
    per_level = distinct.groupBy(*[_q(k) for k in keys], F.col("__v"), _q(origin_col).alias("__o")).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    per_key = per_level.groupBy(*[_q(k) for k in keys]).agg(
        F.max(F.struct("__v", "__o", "__rows", "__distinct")).alias("__top")
    )
    return per_key.where(F.col("__top.__distinct") >= 2).select(
        *keys,
        F.col("__top.__rows").cast("bigint").alias("top_rows"),
        F.col("__top.__distinct").cast("bigint").alias("distinct_top"),
    )


def null_key_parts(staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key column (in key order): ``key_column``, ``position`` (1-based), ``null_rows`` and ``rows``.

    One aggregation over the table counts NULLs of every key column at once.
    """
    counts = staging.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_q(k).isNull()).alias(f"__n{i}") for i, k in enumerate(keys)],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(k).alias("key_column"), F.lit(i + 1).alias("position"), F.col(f"__n{i}").alias("null_rows"))
            for i, k in enumerate(keys)
        ]
    )
    return counts.select(F.inline(per_column), F.col("__rows").alias("rows")).select(
        "key_column", F.col("position").cast("int"), F.col("null_rows").cast("bigint"), F.col("rows").cast("bigint")
    )


DRIFT_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("live_type", StringType()),
        StructField("archive_type", StringType()),
        StructField("status", StringType()),
    ]
)


def schema_drift(spark: SparkSession, live: StructType, archive: StructType, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column of either schema (names compared ignoring case): types and drift status.

    Status is ``same``, ``missing_in_archive``, ``extra_in_archive`` or ``type_differs``; types are
    lower-case SQL names. Columns in ``exclude`` (such as the archive-schema name) are skipped.
    """
    skip = {c.lower() for c in exclude}
    live_types = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in live.fields if f.name.lower() not in skip}
    arch_types = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in archive.fields if f.name.lower() not in skip}
    rows = []
    for key in [*live_types, *(k for k in arch_types if k not in live_types)]:
        name = (live_types.get(key) or arch_types[key])[0]
        lt = live_types.get(key, (None, None))[1]
        at = arch_types.get(key, (None, None))[1]
        if lt is None:
            status = "extra_in_archive"
        elif at is None:
            status = "missing_in_archive"
        else:
            status = "same" if lt == at else "type_differs"
        rows.append((name, lt, at, status))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def daily_change_counts(df: DataFrame, time_col: str, by: Sequence[str] = ("shard_no",)) -> DataFrame:
    """Rows per calendar day of ``time_col`` (its stored wall-clock date; NULL day for NULL times) and ``by``."""
    return df.groupBy(_q(time_col).cast("date").alias("day"), *[_q(b) for b in by]).agg(F.count(F.lit(1)).alias("rows"))


def back_dated_edits(df: DataFrame, edit_col: str = "edittm", create_col: str = "createtm") -> DataFrame:
    """Rows edited before they were created, per month of creation, with the largest gap in whole days."""
    back = df.where(_q(edit_col) < _q(create_col))
    gap = F.expr(f"timestampdiff(DAY, `{edit_col}`, `{create_col}`)")
    return back.groupBy(month_text(_q(create_col)).alias("create_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(gap).cast("bigint").alias("max_gap_days")
    )


def archive_schema_counts(archive: DataFrame, pairs: DataFrame, table: str, schema_col: str = "arch_schema", version_col: str = "edittm") -> DataFrame:
    """Rows and NULL versions per archive schema, flagged with whether the registry lists it for ``table``."""
    counts = archive.groupBy(_q(schema_col).alias("arch_schema")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_q(version_col).isNull()).alias("null_versions")
    )
    listed = archive_schemas_for(pairs, table).withColumn("__listed", F.lit(True))
    joined = counts.join(listed, counts["arch_schema"].eqNullSafe(listed["_schema"]), "left")
    return joined.select(
        "arch_schema",
        F.col("rows").cast("bigint"),
        F.col("null_versions").cast("bigint"),
        F.coalesce("__listed", F.lit(False)).alias("registered"),
    )


def sentinel_counts(
    staging: DataFrame,
    kept: DataFrame,
    version_col: str,
    sentinels: Sequence[TimeLike],
    sources: Sequence[str],
    origin_col: str = ORIGIN_COL,
) -> DataFrame:
    """Rows whose version is a sentinel value, per source and sentinel, beside how many survive dedup.

    ``staging`` and ``kept`` (the rows the cleanse rule keeps) carry the origin tag. Every
    source and sentinel appears, zero counts included. The sentinel filter is an ``IN`` list of
    typed literals, so it reaches the scan.
    """
    dtype = staging.schema[version_col].dataType
    values = [time_lit(s, dtype) for s in sentinels]
    label = F.when(_q(origin_col) == LIVE, "live").otherwise("archive")

    def per(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(_q(version_col).isin(*values))
            .groupBy(label.alias("source"), _q(version_col).alias("sentinel"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    spark = staging.sparkSession
    combos = [(source, time_text(s)) for source in sources for s in sentinels]
    grid = spark.createDataFrame(combos, "source string, sentinel string").withColumn(
        "sentinel", F.col("sentinel").cast(dtype)
    )
    joined = grid.join(per(staging, "rows"), ["source", "sentinel"], "left").join(per(kept, "kept_rows"), ["source", "sentinel"], "left")
    return joined.select(
        "source",
        "sentinel",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
    )


def archive_only_keys(live: DataFrame, archive: DataFrame, keys: Sequence[str], schema_col: str = "arch_schema") -> DataFrame:
    """Per archive schema, the keys (and their rows) that no live row carries.

    A null-safe anti join on the key, then one aggregation per schema; AQE splits skewed join
    partitions, and the live side ships only its distinct keys.
    """
    live_keys = live.select(*[_q(k) for k in keys]).distinct()
    cond = None
    for k in keys:
        c = archive[k].eqNullSafe(live_keys[k])
        cond = c if cond is None else cond & c
    only = archive.join(live_keys, cond, "left_anti")
    per_key = only.groupBy(_q(schema_col).alias("arch_schema"), *[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias("__rows"))
    return per_key.groupBy("arch_schema").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("__rows").cast("bigint").alias("rows")
    )


def version_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ("ods_update_time",), partition_col: str = "partition_date"
) -> DataFrame:
    """Per key, how two versions of a one-row-per-key table differ; unchanged keys are left out.

    ``change`` is ``added`` (only in the new version), ``removed`` (only in the old), ``moved``
    (its row now sits in another partition) or ``changed`` (same partition, other values).
    Columns in ``ignore`` (load stamps) do not count as changes. One null-safe full outer join
    on the key; both sides already hold one row per key.
    """
    body = [c for c in new.columns if c not in (*keys, *ignore) and c in old.columns]
    o = old.select(*[_q(k).alias(f"__o_{k}") for k in keys], F.struct(*[_q(c) for c in body]).alias("__ob"),
                   _q(partition_col).alias("old_partition"))
    n = new.select(*[_q(k) for k in keys], F.struct(*[_q(c) for c in body]).alias("__nb"), _q(partition_col).alias("new_partition"))
    cond = None
    for k in keys:
        c = n[k].eqNullSafe(o[f"__o_{k}"])
        cond = c if cond is None else cond & c
    joined = n.join(o, cond, "full_outer")
    in_new, in_old = F.col("__nb").isNotNull(), F.col("__ob").isNotNull()
    change = (
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .when(~F.col("old_partition").eqNullSafe(F.col("new_partition")), "moved")
        .when(~F.col("__ob").eqNullSafe(F.col("__nb")), "changed")
    )
    return joined.select(
        *[F.when(in_new, F.col(k)).otherwise(F.col(f"__o_{k}")).alias(k) for k in keys],
        change.alias("change"),
        "old_partition",
        "new_partition",
    ).where(F.col("change").isNotNull())


def column_profile(df: DataFrame, source_col: str | None = None) -> DataFrame:
    """Per column, and per value of ``source_col`` if given: ``rows``, ``nulls`` and exact ``distinct_values``.

    Values are counted first, so a value that most rows share is added up before any shuffle.
    Numbers compare by value: both zeros are equal, and so are all NaNs.
    """
    source = F.lit(None).cast("string") if source_col is None else _q(source_col)
    columns = [f for f in df.schema.fields if f.name != source_col]
    texts = [
        (_q(f.name) + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else _q(f.name)).cast("string").alias(f.name)
        for f in columns
    ]
    cells = df.select(source.alias("__source"), *texts).unpivot("__source", [_q(f.name) for f in columns], "column_name", "value")
    counted = cells.groupBy("__source", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    if source_col is None:  # a table without rows still has its columns
        names = F.explode(F.array(*[F.lit(f.name) for f in columns]))
        empty = df.sparkSession.range(1).select(names.alias("column_name"))
        counted = counted.unionByName(empty.withColumn("n", F.lit(0).cast("bigint")), allowMissingColumns=True)
    return counted.groupBy(F.col("__source").alias(source_col or "source"), "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
