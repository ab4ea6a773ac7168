"""Jobs that keep stored tables right between full rebuilds, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shardfold.operators.dedup import latest_per_key
from shardfold.operators.validity import with_valid_version
from shardfold.plans import jobs
from shardfold.plans.bills import current_heads, current_lines, monthly_totals
from shardfold.plans.deletes import apply_source_deletes
from shardfold.plans.quarantine import cleanse_with_quarantine
from shardfold.plans.running_totals import REPORT, update_monthly_report
from shardfold.session import scratch_path
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec
from shardfold.streaming.jobs import file_stream
from shardfold.streaming.tables import stream_into_ods
from tests.conftest import multiset
from tests.test_plans import plan

D = dt.datetime
SPEC = TableSpec(name="bills", keys=("k", "part"), version_col="v", mode="3")
COLUMNS = "k string, part string, v timestamp_ntz, n int, spark_isonline string"
NOW = D(2019, 7, 2, 3)


def test_valid_versions_match_a_search_of_all(spark):
    rng = random.Random(4)
    record = lambda: (rng.choice("abc"), rng.choice(["x", None]))
    moment = lambda: D(2019, rng.randrange(1, 5), rng.randrange(1, 4))
    versions = [(record(), moment(), (rng.choice(["1", "0"]), rng.choice([None, "10", "20"]))) for _ in range(25)]
    events = [(record(), moment(), i // 2) for i in range(120)] + [(("none", None), moment(), -1)] * 2
    shape = "record struct<a: string, b: string>, at timestamp_ntz"
    found = with_valid_version(
        spark.createDataFrame(events, f"{shape}, id int"), spark.createDataFrame(versions, f"{shape}, value struct<live: string, status: string>")
    )
    rank = lambda version: (version[1], version[2][0], version[2][1] or "")

    def expected(of, at, number):
        own = [v for v in versions if v[0] == of]
        valid = max((v for v in own if v[1] <= at), key=rank, default=None)
        return number, at, valid and (valid[1], valid[2]), bool(own)

    got = [(r.id, r.at, r.valid and (r.valid.at, tuple(r.valid.value)), r.known) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(str(expected(*event)) for event in events)


def test_deleted_bills_give_way_to_their_archived_rows(spark):
    live = [("a", None, D(2019, 5, 1), 1, "1"), ("b", "x", D(2019, 5, 2), 2, "1"), ("c", "x", None, 3, "1"), ("d", "x", D(2019, 6, 1), 4, "1")]
    archive = [("a", None, D(2018, 1, 1), 7, "0"), ("a", None, D(2018, 2, 1), 8, "0"), ("d", "x", D(2018, 1, 1), 9, "0"), ("e", "x", None, 5, "0")]
    live, archive = (spark.createDataFrame(rows, COLUMNS) for rows in (live, archive))
    lake = Lake.scratch(spark, "t_deletes")
    lake.publish("ods", jobs.to_ods(live.unionByName(archive), SPEC, NOW), partition_by=["partition_date"])
    today = live.where("k in ('b', 'd')")
    with pytest.raises(ValueError, match="no rows"):
        apply_source_deletes(lake, "ods", today.limit(0), archive, SPEC, NOW)
    changes = apply_source_deletes(lake, "ods", today, archive, SPEC, NOW).collect()
    assert sorted((r.k, r.change, r.old_version, r.new_version) for r in changes) == [
        ("a", "restored", D(2019, 5, 1), D(2018, 2, 1)), ("c", "removed", D(2017, 1, 1), None)
    ]
    wanted = latest_per_key(today.unionByName(archive), SPEC.keys, "v")
    assert multiset(lake.read("ods").select(*wanted.columns).collect()) == multiset(wanted.collect())
    assert apply_source_deletes(lake, "ods", today, archive, SPEC, NOW).isEmpty()


def test_impossible_rows_are_set_aside_once(spark):
    rows = [("a", "x", D(2099, 1, 1), 1, "1"), ("a", "x", D(2019, 1, 1), 2, "1"), ("b", None, D(1900, 1, 1), 3, "1"), ("b", None, D(1900, 1, 1), 3, "1")]
    staged = spark.createDataFrame([*rows, ("c", "x", None, 4, "1")], COLUMNS)
    log = TableSpec(name="log", keys=(), version_col="v", mode="1")
    ctx = jobs.Consolidation(spark, None, None, [SPEC, log], Lake.scratch(spark, "t_aside"), NOW)
    for _ in range(2):
        found = cleanse_with_quarantine(ctx, lambda spec: staged).collect()
        assert [tuple(r) for r in found] == [("bills", 5, 1, 2, 2, 1, 1), ("log", 5, 1, 2, 2, None, None)]
        assert sorted((r.n, r.reason) for r in ctx.lake.read("quarantine_bills").collect()) == [(1, "future"), (3, "early"), (3, "early")]
    assert {r.n for r in ctx.lake.read("ods_bills").collect()} == {2, 4}


HEAD = TableSpec(name="adj_head", keys=("locno", "owner_no", "adj_no"), version_col="edittm", mode="1")
LINE = TableSpec(name="adj_dtl", keys=("locno", "owner_no", "stockadj_no", "item_no"), version_col="edittm", mode="1")


@pytest.mark.parametrize("stop_at", [None, "monthly_report_lines", "monthly_report_heads", REPORT])
def test_report_follows_each_load_even_after_a_stop(spark, stop_at):
    heads = [[("1", None, "A", " in ", D(2019, 1, 1), "1")], [("1", None, "A", "out", D(2019, 1, 2), "1"), ("1", None, "B", "in", None, "1")]]
    lines = [
        [("1", None, "A", "i", 5, D(2019, 1, 1), "1"), ("1", None, "B", "i", -3, D(2019, 1, 1), "1")],
        [("1", None, "A", "i", 7, D(2019, 2, 1), "1"), ("1", None, "B", "j", 2, D(2018, 1, 1), "1"), ("1", None, "B", "i", 9, D(2018, 1, 1), "1")],
    ]
    head_columns = "locno string, owner_no string, adj_no string, adj_type string, edittm timestamp_ntz, spark_isonline string"
    line_columns = "locno string, owner_no string, stockadj_no string, item_no string, adj_qty int, edittm timestamp_ntz, spark_isonline string"
    lake = Lake.scratch(spark, "t_totals")

    def load(night: int, into: Lake) -> list:
        new = spark.createDataFrame(lines[night], line_columns), spark.createDataFrame(heads[night], head_columns)
        return multiset(update_monthly_report(into, *new, LINE, HEAD, D(2019, 3, 1 + night)).collect())

    def stop(event: str, name: str) -> None:
        if (event, name) == ("published" if name != REPORT else "written", stop_at):
            raise RuntimeError("stopped here")

    load(0, lake)
    if stop_at:
        with pytest.raises(RuntimeError, match="stopped here"):
            load(1, lake.with_listener(stop))
    every = spark.createDataFrame(lines[0] + lines[1], line_columns), spark.createDataFrame(heads[0] + heads[1], head_columns)
    whole = multiset(monthly_totals(current_lines(every[0], LINE), current_heads(every[1], HEAD)).collect())
    assert load(1, lake) == whole and load(1, lake) == whole


def test_totals_of_some_bills_shuffle_their_lines_once(spark):
    owners = [(locno, owner) for locno in ("1", None) for owner in ("o", None)]
    amounts = [(-2, "201901"), (3, "201902"), (3, "201902"), (None, "201901")]
    lines = [(*who, bill, *amount) for who in owners for bill in ("A", "B", "C", None) for amount in amounts]
    lines = spark.createDataFrame(lines, "locno string, owner_no string, stockadj_no string, adj_qty int, partition_date string")
    heads = [(*who, bill, kind) for who in owners for bill, kind in (("A", "IN"), ("C", "OUT"), (None, "IN"))]
    heads = spark.createDataFrame(heads, "locno string, owner_no string, adj_no string, adj_type string")
    bills = spark.createDataFrame([(*who, bill) for who in owners for bill in ("A", "B", None)], "locno string, owner_no string, bill_no string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        picked = monthly_totals(lines, heads, bills)
        exchanges = [line for line in plan(picked).splitlines() if "Arguments: hashpartitioning(" in line]
        assert sum("stockadj_no" in line for line in exchanges) == 1
        assert multiset(picked.collect()) == multiset(monthly_totals(lines.where("stockadj_no is null or stockadj_no != 'C'"), heads).collect())
    finally:
        spark.conf.set(name, before)


def test_streamed_table_stays_small_and_readable(spark):
    lake, inbox = Lake.scratch(spark, "t_stream"), scratch_path(spark, "t-inbox")
    rows = [(str(i % 3), None, D(2019, 1 + i % 4, 1 + i), i) for i in range(12)]
    shape = "k string, part string, v timestamp_ntz, n int"
    lake.publish("ods", jobs.to_ods(spark.createDataFrame([("0", None, None, 99, "0")], COLUMNS), SPEC, NOW), partition_by=["partition_date"])
    for row in random.Random(2).sample(rows, len(rows)):
        spark.createDataFrame([row], shape).coalesce(1).write.mode("append").parquet(inbox)
    checkpoint = scratch_path(spark, "t-checkpoint")
    for _ in range(2):
        stream = file_stream(spark, inbox, spark.createDataFrame([], shape).schema, max_files_per_trigger=3)
        stream_into_ods(lake, "ods", stream, SPEC, checkpoint, keep=1).awaitTermination()
    best = {k: max((r for r in rows if r[0] == k), key=lambda r: r[2]) for k in "012"}
    assert {(r.k, r.n) for r in lake.read("ods").collect()} == {(k, r[3]) for k, r in best.items()}
    assert len(lake.versions("ods")) == 2
    assert lake.unused_folders("ods").isEmpty()
