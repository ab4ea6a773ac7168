"""Checking that a written table has the very rows of its source, not just as many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checksum(columns: list[str]) -> list[Column]:
    """Aggregates that are equal for equal bags of rows, in any order: rows, and two sums of their hashes.

    A hash passes over NULLs, so which columns are NULL is hashed too.
    """
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))
    one = F.xxhash64(nulls, *values)
    sums = [F.sum(x.cast("decimal(20,0)")) for x in (one, F.xxhash64(F.lit(1), one, F.hash(*values)))]
    return [F.count(F.lit(1)).alias("rows"), F.struct(*sums).alias("sums")]


def compare_contents(source: DataFrame, written: DataFrame, month: str = "partition_date") -> DataFrame:
    """Per ``month`` of ``source``: rows on both sides, and how many are missing from ``written`` or extra in it.

    Rows are equal if all columns are, NULL only to NULL; each copy counts. Both tables are first summed up by month
    without moving their rows. Only rows of months that differ are then compared one by one.
    """
    columns = source.columns
    if sorted(columns) != sorted(written.columns):
        raise ValueError(f"columns differ: {sorted(set(columns) ^ set(written.columns))}")
    sides = [side.groupBy(month).agg(*_checksum(columns)).toDF(month, f"{name}_rows", name) for side, name in ((source, "source"), (written, "written"))]
    months = sides[0].join(sides[1], month, "left").withColumn("same", F.coalesce(F.col("source") == F.col("written"), F.lit(False))).checkpoint()
    differing = [r[0] for r in months.where("not same").select(month).collect()]

    signed = [side.where(F.col(month).isin(differing)).select(*columns, F.lit(n).alias("copies in source")) for side, n in ((source, 1), (written, -1))]
    more = F.sum("copies in source")
    rows = signed[0].unionByName(signed[1]).groupBy(*(F.col(f"`{c}`") for c in columns)).agg(more.alias("more"))
    counts = rows.groupBy(month).agg(F.sum(F.greatest("more", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("extra"))
    zero = F.lit(0).cast("bigint")
    return months.join(counts, month, "left").select(
        month,
        "source_rows",
        F.coalesce("written_rows", zero).alias("written_rows"),
        F.coalesce("missing", zero).alias("missing_rows"),
        F.coalesce("extra", zero).alias("extra_rows"),
        "same",
    )
