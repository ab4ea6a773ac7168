"""JDBC sources: whole-table reads, month-sliced parallel reads and SQL over a source view.

Connections are supplied by the caller (URL, driver, user and password in ``properties``);
nothing here knows a host or a credential.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.temporal import TimeLike, month_slice, slice_predicates


@dataclass(frozen=True)
class JdbcSource:
    """One table reachable over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    identifier_quote: str = '"'

    def quoted(self, column: str) -> str:
        q = self.identifier_quote
        return f"{q}{column.replace(q, q + q)}{q}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table, **self.properties}


def jdbc_scan(spark: SparkSession, source: JdbcSource) -> DataFrame:
    """Every row and column of the source table, with the schema the source declares."""
    return spark.read.format("jdbc").options(**source.options()).load()


def jdbc_scan_monthly(
    spark: SparkSession,
    source: JdbcSource,
    column: str,
    lower: TimeLike,
    upper: TimeLike,
    *,
    include_remainder: bool = False,
    slice_col: str | None = "slice",
) -> DataFrame:
    """Read the source in parallel, one task per month slice of ``column``.

    Each slice becomes one WHERE clause, so each is one read task and no row is read twice.
    Rows no slice covers are not read unless ``include_remainder`` adds a last clause for them.
    With ``slice_col``, each row carries its slice index, recomputed from the same boundaries.
    Cap concurrent connections by the number of executors, and set ``fetchsize`` in the
    source properties for large tables.
    """
    predicates = slice_predicates(source.quoted(column), lower, upper, include_remainder)
    props = dict(source.properties)
    df = spark.read.jdbc(source.url, source.table, predicates=predicates, properties=props)
    if slice_col:
        df = df.withColumn(slice_col, month_slice(F.col(column), lower, upper, df.schema[column].dataType))
    return df


def count_rows_at_source(spark: SparkSession, source: JdbcSource, where: str | None = None) -> DataFrame:
    """Row count computed by the source database itself (the ``query`` option pushes the count)."""
    condition = f" WHERE {where}" if where else ""
    options = {k: v for k, v in source.options().items() if k != "dbtable"}
    options["query"] = f"SELECT COUNT(*) AS rows FROM {source.table}{condition}"
    return spark.read.format("jdbc").options(**options).load()
