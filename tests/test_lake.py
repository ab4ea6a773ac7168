"""Safe publishing, appends, recovery of a half-done publish, and month-level merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shardfold.plans.jobs import to_ods
from shardfold.plans.upsert import incremental_pull, merge_into_ods
from shardfold.sources.lake import ROWS_PROPERTY, Lake
from shardfold.sources.registry import TableSpec

D = dt.datetime


def test_failed_replace_keeps_old_rows_and_schema(spark):
    lake = Lake.scratch(spark, "t_replace")
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    lake.publish("stg", old)
    # A made-up write that fails partway through, standing in for a crashed job.
    broken = spark.createDataFrame([("x",), ("y",)], "other string").withColumn(
        "boom", F.when(F.col("other") == "y", F.raise_error(F.lit("write failed partway"))).otherwise(F.lit(1))
    )
    with pytest.raises(PySparkException):
        lake.publish("stg", broken)
    assert lake.read("stg").columns == ["k", "v"]
    assert sorted(tuple(r) for r in lake.read("stg").collect()) == [("a", 1), ("b", 2)]
    new = spark.createDataFrame([("t1", "L")], "team_no string, locno string")
    lake.publish("stg", new)
    assert lake.read("stg").columns == ["team_no", "locno"] and lake.read("stg").count() == 1


def test_partitioned_refresh_drops_absent_months(spark):
    lake = Lake.scratch(spark, "t_refresh")
    rows = spark.createDataFrame([(1, "201801"), (2, "201802"), (3, "201903")], "id int, partition_date string")
    lake.publish("ods", rows, partition_by=["partition_date"])
    lake.publish("ods", rows.where(F.col("partition_date") == "201903"), partition_by=["partition_date"])
    assert [tuple(r) for r in lake.read("ods").collect()] == [(3, "201903")]
    assert lake.partitions("ods") == ["201903"]
    assert lake.read("ods").where(F.col("partition_date") == "201801").count() == 0


def test_recover_swaps_in_a_written_version(spark):
    lake = Lake.scratch(spark, "t_recover")
    lake.publish("t", spark.createDataFrame([(1,)], "v int"), run_key="r1")

    class Stop(Exception):
        pass

    def stop_after_write(event, name):
        if event == "written":
            raise Stop()

    stopping = lake.with_listener(stop_after_write)
    with pytest.raises(Stop):
        stopping.publish("t", spark.createDataFrame([(2,)], "v int"), run_key="r2")
    assert [r.v for r in lake.read("t").collect()] == [1]
    assert lake.recover("t", "r2") is not None
    assert [r.v for r in lake.read("t").collect()] == [2]


def test_recover_leaves_half_written_and_foreign_versions(spark):
    lake = Lake.scratch(spark, "t_recover_parts")
    old = spark.createDataFrame([(1, "201801")], "v int, month string")
    new = spark.createDataFrame([(2, "201801"), (3, "201802")], "v int, month string")
    lake.publish("t", old, partition_by=["month"], run_key="r1", job="cleanse")

    class Stop(Exception):
        pass

    def stop(version):
        raise Stop()

    with pytest.raises(Stop):
        lake.publish("t", new, partition_by=["month"], run_key="r1", job="cleanse", before_swap=stop)
    assert lake.recover("t", "r1", "cleanse") is None
    assert [r.v for r in lake.read("t").collect()] == [1]

    def stop_after_write(event, name):
        if event == "written":
            raise Stop()

    with pytest.raises(Stop):
        lake.with_listener(stop_after_write).publish("t", new, partition_by=["month"], run_key="r1", job="merge")
    assert lake.recover("t", "r1", "cleanse") is None
    assert lake.recover("t", "r1", "merge") is not None
    assert lake.recover("t", "r1", "merge") is None
    assert sorted(r.v for r in lake.read("t").collect()) == [2, 3]


def test_append_creates_then_appends(spark):
    lake = Lake.scratch(spark, "t_append")
    rows = spark.createDataFrame([("a", D(2019, 7, 1))], "table_name string, finished_at timestamp_ntz")
    assert not lake.exists("ledger")
    lake.append("ledger", rows)
    lake.append("ledger", rows)
    assert lake.read("ledger").count() == 2


def test_merge_rewrites_only_touched_months(spark):
    lake = Lake.scratch(spark, "t_merge")
    schema = "k string, edittm timestamp_ntz, spark_isonline string, ods_update_time string, partition_date string"
    base = spark.createDataFrame(
        [
            ("a", D(2017, 3, 1), "0", "2019-07-01 03:00:00", "201703"),
            ("b", D(2017, 3, 5), "0", "2019-07-01 03:00:00", "201703"),
            ("c", D(2016, 1, 1), "0", "2019-07-01 03:00:00", "201601"),
            ("d", D(2015, 1, 1), "0", "2019-07-01 03:00:00", "201501"),
        ],
        schema,
    )
    first = lake.publish("ods", base, partition_by=["partition_date"], run_key="r1")
    incoming = spark.createDataFrame(
        [("a", D(2019, 1, 2), "1"), ("c", D(2015, 6, 1), "1"), ("e", None, "1")],
        "k string, edittm timestamp_ntz, spark_isonline string",
    )
    spec = TableSpec(name="t", keys=("k",), version_col="edittm")
    second = merge_into_ods(lake, "ods", incoming, spec, D(2019, 7, 2, 3), run_key="r2")
    got = sorted((r.k, r.partition_date, r.ods_update_time) for r in lake.read("ods").collect())
    assert got == [
        ("a", "201901", "2019-07-02 03:00:00"),
        ("b", "201703", "2019-07-01 03:00:00"),
        ("c", "201601", "2019-07-01 03:00:00"),
        ("d", "201501", "2019-07-01 03:00:00"),
        ("e", "201701", "2019-07-02 03:00:00"),
    ]
    reused = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.qualified(second)} PARTITION (partition_date = '201501')").collect()
    location = next(r.data_type for r in reused if r.col_name == "Location")
    assert first.lower() in location.lower()


def _made_up_ods(spark, lake):
    # Made-up ODS rows of a one-key table, as an earlier load would have left them.
    base = spark.createDataFrame(
        [("a", D(2018, 12, 1), "1", "2019-07-01 03:00:00", "201812"), ("b", None, "0", "2019-07-01 03:00:00", "201701")],
        "k string, edittm timestamp_ntz, spark_isonline string, ods_update_time string, partition_date string",
    )
    lake.publish("ods", base, partition_by=["partition_date"], run_key="r1")
    return base


def test_failed_merge_keeps_the_old_ods(spark):
    lake = Lake.scratch(spark, "t_merge_fail")
    base = _made_up_ods(spark, lake)
    # A made-up increment whose read fails partway, standing in for a crashed merge.
    broken = spark.createDataFrame([("a", D(2019, 2, 1), "1"), ("c", D(2019, 3, 1), "1")], "k string, edittm timestamp_ntz, spark_isonline string")
    broken = broken.where(F.when(F.col("k") == "c", F.raise_error(F.lit("merge failed partway"))).otherwise(F.lit(True)))
    spec = TableSpec(name="t", keys=("k",), version_col="edittm")
    with pytest.raises(Exception, match="merge failed partway"):
        merge_into_ods(lake, "ods", broken, spec, D(2019, 7, 2, 3), run_key="r2")
    assert sorted(map(tuple, lake.read("ods").collect()), key=repr) == sorted(map(tuple, base.collect()), key=repr)


def test_incremental_pull_advances_the_watermark(spark):
    lake = Lake.scratch(spark, "t_incremental")
    _made_up_ods(spark, lake)
    live = spark.createDataFrame(
        [("a", D(2018, 12, 1)), ("a", D(2019, 1, 5)), ("c", D(2019, 1, 1)), ("d", None)], "k string, edittm timestamp_ntz"
    )
    spec = TableSpec(name="t", keys=("k",), version_col="edittm")
    first = incremental_pull(lake, "ods", live, spec, D(2019, 7, 2, 3), "2019-01-01 00:00:00")
    assert first == D(2019, 1, 5)
    got = sorted((r.k, r.edittm) for r in lake.read("ods").collect())
    assert got == [("a", D(2019, 1, 5)), ("b", None)]
    assert incremental_pull(lake, "ods", live, spec, D(2019, 7, 3, 3), "2019-01-01 00:00:00") is None
    assert lake.read("watermarks").count() == 1


def test_dropping_a_superseded_version_keeps_every_current_row(spark):
    lake = Lake.scratch(spark, "t_drop")
    spec = TableSpec(name="t", keys=("k",), version_col="v", mode="3")
    schema = "k string, v timestamp_ntz, spark_isonline string"
    old = spark.createDataFrame([("a", D(2018, 1, 5), "1"), ("b", D(2018, 2, 5), "1")], schema)
    first = lake.publish("ods", to_ods(old, spec, D(2019, 7, 1)), partition_by=["partition_date"])
    merge_into_ods(lake, "ods", spark.createDataFrame([("a", D(2018, 1, 9), "1")], schema), spec, D(2019, 7, 2))
    assert lake.unused_folders("ods").count() == 0
    spark.sql(f"DROP TABLE {lake.qualified(first)}")
    assert {(r.k, r.v) for r in lake.read("ods").collect()} == {("a", D(2018, 1, 9)), ("b", D(2018, 2, 5))}
    unused = [r.folder for r in lake.unused_folders("ods").collect()]
    assert len(unused) == 1 and unused[0].endswith(f"{first}/partition_date=201801")


def test_removing_superseded_versions_needs_no_search_through_all_files(spark, monkeypatch):
    lake = Lake.scratch(spark, "t_clear")
    months = spark.range(4).selectExpr("id", "cast(id % 2 as string) as month")
    first = lake.publish("t", months, partition_by=["month"])
    lake.replace_partitions("t", months.where("month = 0"), ["0"], "month")
    with monkeypatch.context() as patch:
        patch.setattr(Lake, "unused_folders", None)
        gone = lake.remove_superseded("t")
    assert len(gone) == 1 and gone[0].endswith(f"{first}/month=0")
    assert lake.read("t").count() == 4 and lake.unused_folders("t").isEmpty()


def test_rows_of_shared_partitions_are_not_counted_again(spark):
    lake = Lake.scratch(spark, "t_count")
    shape = "k int, month string"
    first = lake.publish("t", spark.createDataFrame([(i, str(i % 5)) for i in range(15)], shape), partition_by=["month"])
    assert lake.row_count("t") == 15
    # A made-up count, to tell whether the next version builds on it.
    lake.set_properties(first, {ROWS_PROPERTY: 1015})
    lake.replace_partitions("t", spark.createDataFrame([(1, "1"), (4, "5"), (4, "5")], shape), ["1", "5"], "month")
    assert lake.row_count("t") == 1015 - 3 + 3 and lake.read("t").count() == 15
    lake.replace_partitions("t", spark.createDataFrame([(1, "1")], shape), ["0", "1", "2"], "month")
    assert lake.row_count("t") == lake.read("t").count() == 9
    lake.replace_partitions("t", spark.createDataFrame([(5, "3")], shape), ["3"], "month")
    lake.remove_superseded("t")
    assert lake.row_count("t") == lake.read("t").count() == 7
