"""Physical plans: filters reach the scan, ODS ranges prune partitions, dedup shuffles once."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from shardfold.functions.temporal import month_partition
from shardfold.plans import reports
from shardfold.plans.jobs import layer_condition
from shardfold.plans.upsert import other_months
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_projection_prunes_scan_columns(spark, sf001):
    text = plan(reports.month_partition(spark, sf001))
    schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert schema.strip() == "ReadSchema: struct<stockadj_no:string,edittm:timestamp_ntz>"


def test_latest_per_key_shuffles_once_on_the_key(spark, sf001):
    text = plan(reports.latest_per_key(spark, sf001))
    exchanges = [line for line in text.splitlines() if re.search(r"Arguments: hashpartitioning\(", line)]
    keyed = [line for line in exchanges if "locno" in line and "size_no" in line]
    assert len(keyed) == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ods_audit_prunes_month_partitions(spark):
    lake = Lake.scratch(spark, "t_prune")
    # Made-up ODS rows spread over three months.
    rows = spark.createDataFrame(
        [("a", "2018-03-04 00:00:00"), ("b", "2018-12-31 23:00:00"), ("c", "2020-01-01 00:00:00")], "k string, t string"
    ).select("k", F.col("t").cast("timestamp_ntz").alias("edittm"))
    lake.publish("ods", rows.withColumn("partition_date", month_partition(rows, "edittm")), partition_by=["partition_date"])
    table = lake.read("ods")
    spec = TableSpec(name="t", keys=("k",), version_col="edittm")
    condition = layer_condition(table, spec, "2018-01-01 00:00:00", "2019-01-01 00:00:00", partitioned=True)
    text = plan(table.where(condition))
    filters = next(line for line in text.splitlines() if "PartitionFilters" in line)
    assert "partition_date" in filters and "201801" in filters and "201901" in filters
    assert table.where(condition).count() == 2


def test_merge_looks_for_replaced_rows_in_other_months_only(spark):
    lake = Lake.scratch(spark, "t_months")
    shape = "k string, part string, partition_date string"
    rows = [("a", None, "201801"), ("b", "x", "201802"), ("c", None, "201803"), (None, None, "201804"), ("d", "x", "201805")]
    lake.publish("ods", spark.createDataFrame(rows, shape), partition_by=["partition_date"])
    incoming = spark.createDataFrame([("a", None, "201802"), ("b", "x", "201802"), (None, None, "201803"), ("c", "x", "201803")], shape)
    months = other_months(lake.read("ods"), incoming, ["k", "part"], {"201802", "201803"})
    filters = next(line for line in plan(months).splitlines() if "PartitionFilters" in line)
    assert "NOT partition_date" in filters and "201802" in filters and "201803" in filters
    assert {r.partition_date for r in months.collect()} == {"201801", "201804"}
