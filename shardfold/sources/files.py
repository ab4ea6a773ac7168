"""File sources: a folder of Parquet tables, and plain text files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetFolder:
    """Tables stored as ``<root>/<name>.parquet``.

    Live data of logical table ``T`` is ``T<live_suffix>`` and its archive rows, from all archive
    schemas with the schema name in a column, are ``T<archive_suffix>``. A table is resolved
    (files listed, schema read from the footers) once per folder object; later reads reuse the
    resolved plan, so planning many jobs over one table does not list it again.
    """

    spark: SparkSession
    root: str
    live_suffix: str = "_live"
    archive_suffix: str = "_arch"
    _resolved: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = self.spark.read.parquet(self.path(name))
        return self._resolved[name]

    def exists(self, name: str) -> bool:
        try:
            self.table(name)
        except AnalysisException:
            return False
        return True

    def maybe(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist (a missing ledger is an empty one)."""
        return self.table(name) if self.exists(name) else None

    def live_name(self, table: str) -> str:
        return f"{table}{self.live_suffix}"

    def archive_name(self, table: str) -> str:
        return f"{table}{self.archive_suffix}"

    def live(self, table: str) -> DataFrame:
        return self.table(self.live_name(table))

    def archive(self, table: str) -> DataFrame:
        return self.table(self.archive_name(table))

    def has_live(self, table: str) -> bool:
        return self.exists(self.live_name(table))

    def has_archive(self, table: str) -> bool:
        return self.exists(self.archive_name(table))


def text_scan(spark: SparkSession, path: str | list[str], line_sep: str = "\n") -> DataFrame:
    """One row per line, exactly as stored, without the line ending.

    The separator is fixed to ``line_sep`` so a carriage return inside a line is kept rather than
    treated as a line break. Files split across tasks by size like any other file source.
    """
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", "line")
