"""Combining sources: provenance tags, schema alignment, target projection and unions.

All of these are projections and unions, so they add no shuffle: Catalyst flattens the unions
and prunes columns down to the scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORIGIN_COL = "spark_isonline"
LIVE = "1"
ARCHIVE = "0"
MODES = {"1": "live", "2": "archive", "3": "both"}


def tag_provenance(df: DataFrame, origin: str, column: str = ORIGIN_COL) -> DataFrame:
    """Add string column ``column`` holding ``origin``: ``'1'`` for live rows, ``'0'`` for archive rows."""
    return df.withColumn(column, F.lit(origin).cast("string"))


def _lookup(columns: Iterable[str]) -> dict[str, str]:
    return {c.lower(): c for c in columns}


def align_schema(df: DataFrame, target: StructType, fills: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` to ``target``: target order and types, missing columns filled, extras dropped.

    Names match ignoring case. A column ``df`` lacks becomes ``fills[name]`` when given, else a
    NULL of the target type (never the text ``'null'``). Present columns are cast to the target type.
    """
    fills = {k.lower(): v for k, v in (fills or {}).items()}
    have = _lookup(df.columns)
    cols = []
    for field in target.fields:
        source = have.get(field.name.lower())
        if source is not None:
            value = F.col(f"`{source}`")
        else:
            value = fills.get(field.name.lower(), F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def resolve_target_columns(
    target: StructType, source_columns: Sequence[str], keywords: Iterable[str]
) -> list[tuple[str, str]]:
    """Map each target column to the staging column it reads.

    An exact name wins. Otherwise, when the target name without underscores is a keyword and
    staging has that keyword as a column, the keyword column is read (``comment_`` reads
    ``comment``). Anything else is an error, raised before any data is touched.
    """
    have = set(source_columns)
    words = {w.lower() for w in keywords}
    pairs = []
    for field in target.fields:
        if field.name in have:
            pairs.append((field.name, field.name))
            continue
        bare = field.name.replace("_", "")
        if bare.lower() in words and bare in have:
            pairs.append((field.name, bare))
            continue
        raise ValueError(f"target column {field.name!r} has no source column among {list(source_columns)}")
    return pairs


def project_to_target(df: DataFrame, target: StructType, keywords: Iterable[str] = ()) -> DataFrame:
    """Select ``target``'s columns in target order from ``df``, cast to the target types."""
    pairs = resolve_target_columns(target, df.columns, keywords)
    types = {f.name: f.dataType for f in target.fields}
    return df.select(*[F.col(f"`{src}`").cast(types[dst]).alias(dst) for dst, src in pairs])


def union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Concatenate live shards by column name in the first shard's column order, keeping repeats.

    The shards must carry the same column names (compared ignoring case); a shard with a
    different column set is a configuration error, not something to paper over with NULLs.
    """
    if not shards:
        raise ValueError("no shards to union")
    first = {c.lower() for c in shards[0].columns}
    for i, shard in enumerate(shards[1:], start=2):
        other = {c.lower() for c in shard.columns}
        if other != first:
            raise ValueError(
                f"shard {i} columns differ from shard 1: missing {sorted(first - other)}, extra {sorted(other - first)}"
            )
    return reduce(lambda a, b: a.unionByName(b), shards)


def archive_schemas_for(pairs: DataFrame, table: str) -> DataFrame:
    """The archive schemas the registry lists for ``table`` (exact, case-sensitive name match)."""
    return pairs.where(F.col("table_name") == F.lit(table)).select(F.col("schema_name").alias("_schema")).distinct()


def union_archives(
    archive: DataFrame,
    pairs: DataFrame,
    table: str,
    canonical: StructType,
    schema_col: str = "arch_schema",
) -> DataFrame:
    """Rows of every archive schema registered for ``table``, aligned to the live columns.

    ``archive`` holds the rows of all archive schemas with the schema name in ``schema_col``.
    The registry restriction is a left semi join: the planner broadcasts the registry when its
    measured size is under the broadcast threshold and falls back to a shuffle join beyond it.
    A row copied into two registered schemas is kept twice.
    """
    schemas = archive_schemas_for(pairs, table)
    registered = archive.join(schemas, archive[schema_col] == schemas["_schema"], "left_semi")
    return align_schema(registered, canonical)


def check_mode(mode: str) -> str:
    mode = str(mode).strip()
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    return mode


def consolidate(
    mode: str,
    live: Callable[[], DataFrame],
    archive: Callable[[], DataFrame],
) -> DataFrame:
    """Live rows (mode 1), archive rows (mode 2) or both (mode 3), always in the live columns.

    Sources are passed as callables so that an invalid mode fails before any source is read, and
    archive-only runs never resolve the live shards' data.
    """
    mode = check_mode(mode)
    if mode == "1":
        return live()
    if mode == "2":
        return archive()
    return live().unionByName(archive())
