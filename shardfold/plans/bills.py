"""Reports on whole bills: adjustment headers together with their lines.

Each takes ``(spark, root)`` like the other named reports. A bill is a warehouse, an owner and a
bill number, NULL owners being equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.temporal import month_partition, version_key
from shardfold.operators import dedup, history
from shardfold.operators.combine import LIVE, ORIGIN_COL
from shardfold.operators.validity import with_valid_version
from shardfold.plans.reports import folder, spec_of, staging_of
from shardfold.sources.registry import TableSpec

BILL = ("locno", "owner_no", "bill_no")


def build_version_history(spark: SparkSession, root: str, table: str = "adj_head") -> DataFrame:
    """Every version of each key of ``table``, live or archived, with the period in which it held."""
    src = folder(spark, root)
    spec = spec_of(src, table)
    return history.version_history(staging_of(src, table), spec.keys, spec.version_col)


def incomplete_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills with lines but no header (``no_header``), or with a header but no lines (``no_lines``).

    ``lines`` counts distinct line keys; ``live`` tells whether any row of the bill is live. Both
    tables are reduced to their keys and grouped together, so no join is needed.
    """
    src = folder(spark, root)
    live = F.max(F.col(ORIGIN_COL) == LIVE).alias("live")
    heads = staging_of(src, "adj_head").withColumnRenamed("adj_no", "bill_no").groupBy(*BILL).agg(live)
    keys = [k.replace("stockadj_no", "bill_no") for k in spec_of(src, "adj_dtl").keys]
    lines = staging_of(src, "adj_dtl").withColumnRenamed("stockadj_no", "bill_no").groupBy(*keys).agg(live)
    parts = heads.select(*BILL, "live", F.lit(1).alias("head"), F.lit(0).alias("line")).unionByName(
        lines.select(*BILL, "live", F.lit(0).alias("head"), F.lit(1).alias("line"))
    )
    bills = parts.groupBy(*BILL).agg(F.max("head").alias("head"), F.sum("line").alias("lines"), F.max("live").alias("live"))
    problem = F.when(F.col("head") == 0, "no_header").when(F.col("lines") == 0, "no_lines")
    return bills.withColumn("problem", problem).where("problem is not null").select(*BILL, "problem", "lines", "live")


def _added_up(lines: DataFrame, *by: str) -> DataFrame:
    quantity = F.col("adj_qty").cast("bigint")
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.greatest(quantity, F.lit(0))).alias("gained_qty"),
        F.sum(F.when(quantity < 0, quantity).otherwise(0)).alias("lost_qty"),
    )


def monthly_totals(lines: DataFrame, heads: DataFrame, bills: DataFrame | None = None) -> DataFrame:
    """Lines, stock gained and stock lost per month, warehouse and type, of current lines and headers.

    ``lines`` has its month in ``partition_date``. Lines without a header have type NULL. With ``bills`` (the columns
    of ``BILL``, no bill twice), only their lines count. The few bills then get their types first, and one join both picks
    the lines and gives them their type. Otherwise lines are added up per bill first, so the join with the headers
    carries one row per bill and month.
    """
    heads = heads.select(F.col("locno").alias("h_locno"), F.col("owner_no").alias("h_owner"), "adj_no", "adj_type")

    def typed(df: DataFrame, number: str) -> DataFrame:
        same = (F.col("locno") == F.col("h_locno")) & F.col("owner_no").eqNullSafe(F.col("h_owner")) & (F.col(number) == F.col("adj_no"))
        return df.join(heads, same, "left")

    if bills is not None:
        types = typed(bills, "bill_no").select(F.struct(*BILL).alias("bill"), "adj_type")
        picked = lines.join(types, F.struct("locno", "owner_no", F.col("stockadj_no").alias("bill_no")) == F.col("bill"))
        return _added_up(picked, "partition_date", "locno", "adj_type")
    per_bill = _added_up(lines, "partition_date", "locno", "owner_no", "stockadj_no")
    return typed(per_bill, "stockadj_no").groupBy("partition_date", "locno", "adj_type").agg(
        *[F.sum(c).alias(c) for c in ("lines", "gained_qty", "lost_qty")]
    )


def current_lines(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """What the monthly report needs of each line's latest version; of tied ones the greatest quantity counts."""
    lines = dedup.latest_per_key(staged, spec.keys, spec.version_col, tie_breakers=["adj_qty"])
    month = month_partition(lines, spec.version_col).alias("partition_date")
    return lines.select(*spec.keys, "adj_qty", spec.version_col, ORIGIN_COL, month)


def current_heads(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """What the monthly report needs of each header's latest version: its type, trimmed and in upper case."""
    heads = staged.withColumn("adj_type", F.upper(F.trim("adj_type")))
    heads = dedup.latest_per_key(heads, spec.keys, spec.version_col, tie_breakers=["adj_type"])
    month = month_partition(heads, spec.version_col).alias("partition_date")
    return heads.select(*spec.keys, "adj_type", spec.version_col, ORIGIN_COL, month)


def monthly_adjustment_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock gained and lost per month, warehouse and adjustment type, from current lines and headers."""
    src = folder(spark, root)
    lines = current_lines(staging_of(src, "adj_dtl"), spec_of(src, "adj_dtl"))
    return monthly_totals(lines, current_heads(staging_of(src, "adj_head"), spec_of(src, "adj_head")))


def lines_with_valid_header(spark: SparkSession, root: str) -> DataFrame:
    """Every adjustment line, live or archived, with the status its bill's header had when the line was last edited.

    ``header`` is `valid`, `later` if all of the bill's headers are newer than the line, or `missing` if it has none.
    """
    src = folder(spark, root)
    lines, heads = staging_of(src, "adj_dtl"), staging_of(src, "adj_head")
    lines = lines.select(
        *spec_of(src, "adj_dtl").keys, "adj_qty", "edittm", ORIGIN_COL,
        F.struct("locno", "owner_no", F.col("stockadj_no").alias("bill_no")).alias("record"), version_key(lines, "edittm").alias("at"),
    )
    heads = heads.select(
        F.struct("locno", "owner_no", F.col("adj_no").alias("bill_no")).alias("record"),
        version_key(heads, "edittm").alias("at"), F.struct(ORIGIN_COL, "status").alias("value"),
    )
    header = F.when(F.col("valid").isNotNull(), "valid").when(F.col("known"), "later").otherwise("missing")
    return with_valid_version(lines, heads).select(
        *[c for c in lines.columns if c not in ("record", "at")], header.alias("header"),
        F.col("valid.at").alias("header_from"), F.col("valid.value.status").alias("header_status"),
    )
