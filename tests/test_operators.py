"""Golden cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shardfold.functions.temporal import month_partition
from shardfold.operators import dedup, ordering
from shardfold.operators.combine import (
    ARCHIVE,
    LIVE,
    align_schema,
    consolidate,
    project_to_target,
    tag_provenance,
    union_archives,
    union_shards,
)
from shardfold.operators.profiling import version_diff
from shardfold.sources.registry import registry_pairs

D = dt.datetime
LIVE_SCHEMA = "locno string, owner_no string, adj_no string, edittm timestamp_ntz, qty decimal(12,2), comment string"


@pytest.fixture()
def header_tables(spark):
    # Made-up adjustment headers for the test: one warehouse, reordered and drifted archive columns.
    live = spark.createDataFrame(
        [
            ("L1", "O1", "A1", D(2019, 3, 1, 10), Decimal("5.00"), "new"),
            ("L1", "O1", "A2", None, Decimal("1.00"), "undated"),
            ("L1", "O1", "A3", None, Decimal("2.00"), "undated"),
            ("L1", "O1", "A4", D(2019, 2, 1), Decimal("7.00"), "tie"),
            ("L1", None, "A5", D(2018, 1, 5), Decimal("3.00"), "no owner"),
        ],
        LIVE_SCHEMA,
    )
    archive = spark.createDataFrame(
        [
            ("A1", "L1", "O1", D(2018, 12, 31), "Y"),
            ("A2", "L1", "O1", D(2016, 6, 1), "Y"),
            ("A3", "L1", "O1", D(2017, 6, 1), "Y"),
            ("A4", "L1", "O1", D(2019, 2, 1), "Y"),
            ("A5", "L1", None, D(2018, 2, 5), "Y"),
            ("A6", "L1", "O1", D(2014, 5, 5), "Y"),
        ],
        "adj_no string, locno string, owner_no string, edittm timestamp_ntz, legacy_flag string",
    )
    return live, archive


def test_golden_latest_per_key(spark, header_tables):
    live, archive = header_tables
    aligned = align_schema(archive, live.schema)
    assert aligned.columns == live.columns
    staged = tag_provenance(live, LIVE).unionByName(tag_provenance(aligned, ARCHIVE))
    assert staged.count() == 11
    kept = dedup.latest_per_key(staged, ["locno", "owner_no", "adj_no"], "edittm")
    rows = kept.select("adj_no", "edittm", "qty", "spark_isonline", month_partition(kept, "edittm").alias("p"))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("A1", D(2019, 3, 1, 10), Decimal("5.00"), "1", "201903"),
        ("A2", None, Decimal("1.00"), "1", "201701"),
        ("A3", D(2017, 6, 1), None, "0", "201706"),
        ("A4", D(2019, 2, 1), Decimal("7.00"), "1", "201902"),
        ("A5", D(2018, 2, 5), None, "0", "201802"),
        ("A6", D(2014, 5, 5), None, "0", "201405"),
    ]


def _as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_is_idempotent_and_ignores_partitioning(spark, header_tables):
    live, archive = header_tables
    staged = tag_provenance(live, LIVE).unionByName(tag_provenance(align_schema(archive, live.schema), ARCHIVE))
    keys = ["locno", "owner_no", "adj_no"]
    once = dedup.latest_per_key(staged, keys, "edittm")
    again = dedup.latest_per_key(once, keys, "edittm")
    shuffled = dedup.latest_per_key(staged.repartition(7).orderBy(F.rand(1)), keys, "edittm")
    assert _as_set(once) == _as_set(again) == _as_set(shuffled)


def test_one_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame([("t1", "0", "x"), ("t1", "1", "y"), ("t2", None, None), ("t2", None, None)], "k string, a string, b string")
    got = dedup.one_per_key(df, ["k"]).collect()
    assert len(got) == 2
    inputs = {tuple(r) for r in df.collect()}
    assert all(tuple(r) in inputs for r in got)


def test_align_schema_fills_typed_nulls_and_ignores_case(spark):
    target = StructType([StructField("ID", StringType()), StructField("missing", StringType())])
    df = spark.createDataFrame([("1", "extra")], "id string, other string")
    out = align_schema(df, target)
    assert out.columns == ["ID", "missing"] and out.first() == ("1", None)
    assert out.schema["missing"].dataType == StringType()


def test_union_shards_requires_same_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id int")
    assert union_shards([a, b]).columns == ["id", "v"]
    assert union_shards([a, b, a]).count() == 3
    c = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError):
        union_shards([a, c])


def test_consolidate_rejects_mode_before_reading():
    def fail():
        raise AssertionError("a source was read")

    with pytest.raises(ValueError):
        consolidate("4", fail, fail)


def test_union_archives_uses_registry_exactly(spark):
    lines = spark.createDataFrame(
        [("arch_2014\tadjustment",), ("arch_2017    adjustment",), ("arch_2017,status_log",), ("arch_2015\tadjustment_dtl",), ("",),
         ("arch_2014\tadjustment",), ("arch_x\tADJUSTMENT ",)],
        "line string",
    )
    pairs = registry_pairs(lines)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("arch_2014", "adjustment"), ("arch_2015", "adjustment_dtl"), ("arch_2017", "adjustment"),
        ("arch_2017", "status_log"), ("arch_x", "ADJUSTMENT"),
    ]
    archive = spark.createDataFrame([("a", "arch_2014"), ("b", "arch_2015"), ("c", "arch_2017"), ("d", "arch_x")], "id string, arch_schema string")
    target = StructType([StructField("id", StringType())])
    got = sorted(r.id for r in union_archives(archive, pairs, "adjustment", target).collect())
    assert got == ["a", "c"]


def test_project_to_target(spark):
    staging = spark.createDataFrame([("A1", "c", "o", "t", "1")], "adj_no string, comment string, order string, date_time string, spark_isonline string")
    target = StructType([StructField(n, StringType()) for n in ("adj_no", "comment_", "_order", "date_time")])
    out = project_to_target(staging, target, ["comment", "datetime", "order"])
    assert out.columns == ["adj_no", "comment_", "_order", "date_time"] and tuple(out.first()) == ("A1", "c", "o", "t")
    bad = StructType([*target.fields, StructField("unknown_col", StringType())])
    with pytest.raises(ValueError):
        project_to_target(staging, bad, ["comment"])


def test_global_position_on_a_hot_key(spark):
    hot = spark.range(3000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id"))
    out = ordering.global_position(hot.repartition(5), [F.col("k").asc()], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, 3001))
    by_pos = sorted(out, key=lambda r: r.pos)
    assert [r.k for r in by_pos] == sorted(r.k for r in out)


def test_competition_rank_matches_brute_force(spark):
    values = [5, 3, 3, 9, 1, 3, 9, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, n int")
    got = {r.id: r.rank for r in ordering.competition_rank(df, "n").collect()}
    assert got == {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}


def test_version_diff(spark):
    schema = "k string, v int, ods_update_time string, partition_date string"
    # Made-up versions: one key kept, one moved, one changed, one removed, one added, a NULL key kept.
    old = spark.createDataFrame(
        [("a", 1, "t1", "201701"), ("b", 1, "t1", "201701"), ("c", 1, "t1", "201701"), ("d", 1, "t1", "201701"), (None, 1, "t1", "201701")],
        schema,
    )
    new = spark.createDataFrame(
        [("a", 1, "t2", "201701"), ("b", 1, "t2", "201902"), ("c", 2, "t2", "201701"), ("e", 1, "t2", "201903"), (None, 1, "t2", "201701")],
        schema,
    )
    got = sorted((tuple(r) for r in version_diff(old, new, ["k"]).collect()), key=repr)
    assert got == sorted(
        [("b", "moved", "201701", "201902"), ("c", "changed", "201701", "201701"), ("d", "removed", "201701", None),
         ("e", "added", None, "201903")],
        key=repr,
    )
