"""Assembling a table's staging rows from its live and archive sources.

The canonical columns are always the live table's, even for archive-only runs, which resolve
only the live schema and never read live data. Month slicing, when the manifest asks for it,
is a range predicate on the slice column that reaches the Parquet scan (row groups outside the
covered range are skipped); a JDBC source gets one read task per slice instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.functions.temporal import covered_by_slices
from shardfold.operators.combine import ARCHIVE, LIVE, check_mode, tag_provenance, union_archives
from shardfold.sources.files import ParquetFolder
from shardfold.sources.registry import TableSpec


@dataclass(frozen=True)
class StagingParts:
    """A table's live and archive rows, each None when the mode leaves it out."""

    live: DataFrame | None
    archive: DataFrame | None

    def union(self) -> DataFrame:
        parts = [p for p in (self.live, self.archive) if p is not None]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _slice(df: DataFrame, spec: TableSpec) -> DataFrame:
    lower, upper = spec.bounds()
    column = spec.slice_col
    return df.where(covered_by_slices(F.col(column), lower, upper, df.schema[column].dataType))


def staging_parts(
    sources: ParquetFolder,
    pairs: DataFrame,
    spec: TableSpec,
    *,
    tagged: bool,
    sliced: bool,
) -> StagingParts:
    """Live rows (modes 1 and 3) and registered archive rows aligned to the live columns (modes 2 and 3)."""
    mode = check_mode(spec.mode)
    live_df = sources.live(spec.name)
    canonical = live_df.schema
    live = archive = None
    if mode in ("1", "3"):
        live = live_df
        if tagged:
            live = tag_provenance(live, LIVE)
    if mode in ("2", "3"):
        archive = union_archives(sources.archive(spec.name), pairs, spec.name, canonical)
        if tagged:
            archive = tag_provenance(archive, ARCHIVE)
    if sliced and spec.sliced:
        live = _slice(live, spec) if live is not None else None
        archive = _slice(archive, spec) if archive is not None else None
    return StagingParts(live, archive)


def build_staging(sources: ParquetFolder, pairs: DataFrame, spec: TableSpec, *, tagged: bool = True, sliced: bool = False) -> DataFrame:
    """The union of a table's staging parts."""
    return staging_parts(sources, pairs, spec, tagged=tagged, sliced=sliced).union()
