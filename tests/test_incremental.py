"""Loads of new rows only, repairs and file merging, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from shardfold.plans import jobs
from shardfold.plans.incremental import load_new_rows, loaded_until
from shardfold.plans.maintenance import merge_small_files
from shardfold.plans.reports import latest_per_key
from shardfold.plans.repair import repair_ods
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec
from tests.conftest import multiset

D = dt.datetime
KEYED = TableSpec(name="bills", keys=("k",), version_col="v", mode="1")
LOG = TableSpec(name="log", keys=(), version_col="v", mode="1")
TEAMS = TableSpec(name="teams", keys=("k",), version_col=None, mode="1")
COLUMNS = "k string, v timestamp_ntz, spark_isonline string"
NIGHTS = [D(2019, 1, 1, 3), D(2019, 1, 2, 3), D(2019, 1, 3, 3)]
ARRIVING = {
    NIGHTS[0]: [("a", D(2018, 12, 1), "1"), ("b", None, "1"), ("late", D(2099, 12, 31), "1")],
    NIGHTS[1]: [("a", D(2019, 1, 1, 9), "1"), ("c", D(2019, 1, 1, 9), "1"), ("c", D(2019, 1, 1, 9), "1")],
    NIGHTS[2]: [],
}


def run_night(spark, lake: Lake, night: dt.datetime):
    ctx = jobs.Consolidation(spark, None, None, [KEYED, LOG, TEAMS], lake, night)

    def arrivals(spec, since, until):
        rows = [row for when, rows in ARRIVING.items() if (since is None or when > since) and when <= until for row in rows]
        return spark.createDataFrame(rows, COLUMNS)

    return {r.table_name: (r.loaded_rows, r.ods_rows) for r in load_new_rows(ctx, arrivals).collect()}


def contents(lake: Lake, name: str) -> list:
    return sorted((r.k, str(r.v), r.partition_date) for r in lake.read(name).collect())


def test_each_night_loads_what_is_new(spark):
    lake = Lake.scratch(spark, "t_nights")
    assert run_night(spark, lake, NIGHTS[0]) == {"bills": (3, 3), "log": (3, 3), "teams": (3, 3)}
    assert run_night(spark, lake, NIGHTS[1]) == {"bills": (3, 4), "log": (3, 6), "teams": (6, 4)}
    after = contents(lake, "ods_bills"), contents(lake, "ods_log")
    assert run_night(spark, lake, NIGHTS[1]) == {"bills": (3, 4), "log": (3, 6), "teams": (6, 4)}
    assert run_night(spark, lake, NIGHTS[2]) == {"bills": (0, 4), "log": (0, 6), "teams": (6, 4)}
    assert (contents(lake, "ods_bills"), contents(lake, "ods_log")) == after
    assert ("a", "2019-01-01 09:00:00", "201901") in after[0] and len(after[1]) == 6
    assert loaded_until(lake, "ods_log") == (NIGHTS[2], 0)


@pytest.mark.parametrize("event", ["write_started", "written", "published"])
@pytest.mark.parametrize("table", ["stg_log", "ods_log", "ods_bills"])
def test_a_night_stopped_anywhere_adds_nothing_twice(spark, event, table):
    lake = Lake.scratch(spark, "t_stops")
    run_night(spark, lake, NIGHTS[0])

    def stop(at: str, name: str) -> None:
        if (at, name) == (event, table):
            raise RuntimeError("stopped here")

    with pytest.raises(RuntimeError, match="stopped here"):
        run_night(spark, lake.with_listener(stop), NIGHTS[1])
    assert run_night(spark, lake, NIGHTS[1]) == {"bills": (3, 4), "log": (3, 6), "teams": (6, 4)}


def test_repair_touches_only_outdated_keys(spark):
    lake = Lake.scratch(spark, "t_repair")
    old = [("a", D(2018, 1, 5), "0"), ("b", D(2018, 2, 5), "1"), (None, D(2018, 3, 5), "0"), ("same", D(2018, 3, 6), "0")]
    lake.publish("ods", jobs.to_ods(spark.createDataFrame(old, COLUMNS), KEYED, D(2019, 1, 1)), partition_by=["partition_date"])
    rows = spark.createDataFrame(
        [("a", D(2018, 4, 1), "0"), ("b", D(2017, 1, 1), "1"), ("new", None, "1"), (None, D(2018, 3, 5), "1"), ("same", D(2018, 3, 6), "0")], COLUMNS
    )
    found = {tuple(r) for r in repair_ods(lake, "ods", rows, KEYED, D(2019, 1, 2)).collect()}
    assert found == {
        ("a", "stale", D(2018, 1, 5), D(2018, 4, 1)), ("new", "missing", None, D(2017, 1, 1)), (None, "stale", D(2018, 3, 5), D(2018, 3, 5)),
    }
    now = {(r.k, r.partition_date, r.spark_isonline, r.ods_update_time[:10]) for r in lake.read("ods").collect()}
    assert now == {
        ("a", "201804", "0", "2019-01-02"), ("b", "201802", "1", "2019-01-01"), ("new", "201701", "1", "2019-01-02"),
        (None, "201803", "1", "2019-01-02"), ("same", "201803", "0", "2019-01-01"),
    }
    version = lake.current_version("ods")
    assert repair_ods(lake, "ods", rows, KEYED, D(2019, 1, 3)).count() == 0 and lake.current_version("ods") == version


def test_small_files_are_merged_while_rows_stay(spark):
    lake = Lake.scratch(spark, "t_files")
    rows = spark.range(6000).selectExpr("id", "sha2(string(id), 512) AS text", "IF(id % 3 = 0, '201801', '201802') AS partition_date")
    lake.publish("ods", rows.repartition(6), partition_by=["partition_date"], rebalance=False)
    one_file = spark.createDataFrame([(9999, "x", "201803")], rows.schema)
    lake.replace_partitions("ods", one_file, ["201803"])
    before, sizes = multiset(lake.read("ods").collect()), {r.partition_date: r.bytes for r in lake.file_profile("ods").collect()}

    def stop(event: str, name: str) -> None:
        if event == "written":
            raise RuntimeError("stopped here")

    large = sizes["201801"] + 1000
    with pytest.raises(RuntimeError, match="stopped here"):
        merge_small_files(lake.with_listener(stop), "ods", large=large)
    assert multiset(lake.read("ods").collect()) == before
    assert merge_small_files(lake, "ods", large=large)
    assert lake.remove_superseded("ods")
    assert multiset(lake.read("ods").collect()) == before and lake.unused_folders("ods").count() == 0
    assert {r.partition_date: r.files for r in lake.file_profile("ods").collect()} == {"201801": 1, "201802": 2, "201803": 1}
    assert len(lake.versions("ods")) == 1


def test_files_of_earlier_runs_are_kept(spark):
    lake = Lake.scratch(spark, "t_earlier")
    rows = spark.createDataFrame([("a", "201801")], "k string, partition_date string")
    first = lake.publish("ods", rows, partition_by=["partition_date"])
    later = Lake(spark, lake.database)
    later.publish("ods", rows, partition_by=["partition_date"])
    assert later.remove_superseded("ods") == [] and lake.read(first).count() == 1
