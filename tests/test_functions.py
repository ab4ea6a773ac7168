"""Column expressions: month slices, Java-compatible tokens and trimming, strict integers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shardfold.functions.temporal import (
    month_partition,
    month_slice,
    slice_boundaries,
    slice_count,
    slice_predicates,
    slice_table,
)
from shardfold.session import cluster_conf
from shardfold.sources.files import ParquetFolder

D = dt.datetime


@pytest.mark.parametrize(
    "lower, upper, expected",
    [
        ("2019-01-01", "2019-03-20", ["2019-01-01", "2019-02-01", "2019-03-01"]),
        ("2019-01-20", "2019-03-01", ["2019-01-20", "2019-02-20", "2019-03-20"]),
        ("2019-01-31", "2019-04-01", ["2019-01-31", "2019-02-28", "2019-03-31", "2019-04-30"]),
        ("2019-03-01", "2019-03-31", ["2019-03-01"]),
        ("2019-03-01", "2019-01-01", ["2019-03-01"]),
    ],
)
def test_slice_boundaries(lower, upper, expected):
    assert [b.date().isoformat() for b in slice_boundaries(lower, upper)] == expected
    assert slice_count(lower, upper) == len(expected) - 1


def test_slice_table_matches_python_boundaries(spark):
    for lower, upper in [("2019-01-31", "2019-04-01"), ("2017-01-01", "2019-06-30"), ("2019-03-01", "2019-01-01")]:
        rows = slice_table(spark, lower, upper).orderBy("slice").collect()
        assert [r.slice_end for r in rows] == slice_boundaries(lower, upper)
        assert rows[0].slice_start == D(1970, 1, 1)
        assert [r.slice_start for r in rows[1:]] == [r.slice_end for r in rows[:-1]]


def test_month_slice_labels(spark):
    rows = [
        (D(2001, 5, 5), 0),
        (D(2019, 1, 1), 0),
        (D(2019, 1, 1, 0, 0, 1), 1),
        (D(2019, 2, 1), 1),
        (D(2019, 3, 1), 2),
        (None, None),
        (D(1970, 1, 1), None),
        (D(2019, 3, 1, 0, 0, 1), None),
        (D(1900, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "edittm timestamp_ntz, want int")
    got = df.select("want", month_slice(F.col("edittm"), "2019-01-01", "2019-03-20").alias("slice")).collect()
    assert [(r.want, r.slice) for r in got] == [(w, w) for _, w in rows]


def _brute_slice(value, bounds):
    if value is None or value <= D(1970, 1, 1):
        return None
    for i, b in enumerate(bounds):
        if value <= b:
            return i
    return None


def test_month_slice_agrees_with_brute_force(spark):
    rng = random.Random(5)
    values = [D(2018, 12, 1) + dt.timedelta(seconds=rng.randrange(0, 200 * 86400)) for _ in range(400)]
    values += [b for b in slice_boundaries("2019-01-31", "2019-06-15")]
    values += [b + dt.timedelta(microseconds=1) for b in slice_boundaries("2019-01-31", "2019-06-15")]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    bounds = slice_boundaries("2019-01-31", "2019-06-15")
    got = df.select("v", month_slice(F.col("v"), "2019-01-31", "2019-06-15").alias("s")).collect()
    assert all(r.s == _brute_slice(r.v, bounds) for r in got)


def test_slice_predicates_are_disjoint_and_cover(spark):
    preds = slice_predicates('"edittm"', "2019-01-01", "2019-03-20")
    assert preds[0] == "\"edittm\" > {ts '1970-01-01 00:00:00'} AND \"edittm\" <= {ts '2019-01-01 00:00:00'}"
    assert len(preds) == 3
    full = slice_predicates('"edittm"', "2019-01-01", "2019-03-20", include_remainder=True)
    assert len(full) == 4 and "IS NULL" in full[-1]


def test_month_partition_wall_clock(spark):
    df = spark.createDataFrame(
        [(None,), (D(1900, 1, 1),), (D(1970, 1, 1),), (D(2014, 5, 5, 23, 59, 59),)], "edittm timestamp_ntz"
    )
    assert [r[0] for r in df.select(month_partition(df, "edittm")).collect()] == ["201701", "190001", "197001", "201405"]


def test_cluster_conf_sizes_shuffle_from_input():
    conf = cluster_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert int(cluster_conf(1 << 20, 64)["spark.sql.shuffle.partitions"]) == 128


def _as_spark_sql(predicate: str) -> str:
    return predicate.replace("{ts '", "TIMESTAMP_NTZ '").replace("'}", "'")


@pytest.mark.parametrize(
    "lower, upper", [("2017-01-01", "2019-06-30"), ("2016-01-31", "2016-05-02"), ("2019-03-01", "2019-01-01"), ("2015-02-28", "2017-12-31")]
)
def test_jdbc_slice_predicates_agree_with_slice_labels(spark, sf001, lower, upper):
    df = ParquetFolder(spark, sf001).table("adj_dtl_live").select("edittm")
    labels = {
        r.s: r.n
        for r in df.groupBy(month_slice(F.col("edittm"), lower, upper).alias("s")).count().withColumnRenamed("count", "n").collect()
    }
    predicates = slice_predicates("`edittm`", lower, upper, include_remainder=True)
    by_predicate = [df.where(_as_spark_sql(p)).count() for p in predicates]
    assert by_predicate[:-1] == [labels.get(i, 0) for i in range(len(predicates) - 1)]
    assert by_predicate[-1] == labels.get(None, 0)
    assert sum(by_predicate) == df.count()
