"""Catalog helpers: a table's layout, and SQL over a source exposed as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shardfold.functions.temporal import TimeLike, time_text

LAYOUT_SCHEMA = StructType(
    [
        StructField("pos", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def register_table(
    spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet", database_location: str | None = None
) -> str:
    """Register files at ``path`` as an external catalog table; no data is copied or read."""
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{path}'")
    return qualified


def table_layout(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of catalog table ``table`` in table order: ``pos``, ``column_name``, ``data_type``.

    Only the schema is resolved; no data row is read. Types are lower-case SQL names.
    """
    fields = spark.table(table).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def since_counts(spark: SparkSession, df: DataFrame, view: str, column: str, since: TimeLike) -> DataFrame:
    """Expose ``df`` as temp view ``view`` and count, with SQL, rows after ``since``.

    One row: ``since_strict`` (``column > since``) and ``since_inclusive`` (``column >= since``).
    The instant is a bound parameter, cast to the column's own type so the comparison stays on
    the bare column.
    """
    df.createOrReplaceTempView(view)
    dtype = df.schema[column].dataType.simpleString()
    return spark.sql(
        f"SELECT count_if(`{column}` > CAST(:since AS {dtype})) AS since_strict, "
        f"count_if(`{column}` >= CAST(:since AS {dtype})) AS since_inclusive "
        f"FROM IDENTIFIER(:view) WHERE `{column}` >= CAST(:since AS {dtype})",
        args={"since": time_text(since), "view": view},
    )
