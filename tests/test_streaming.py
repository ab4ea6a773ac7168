"""Streaming jobs stopped and restarted: nothing lost, nothing doubled, late rows never win."""

from __future__ import annotations

import datetime as dt

from shardfold.session import scratch_path
from shardfold.streaming import jobs

D = dt.datetime
SCHEMA = "k string, edittm timestamp_ntz, v string"


def _deliver(spark, inbox, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def _run(query):
    query.awaitTermination()


def test_staging_append_survives_restart(spark):
    inbox, sink, ckpt = (scratch_path(spark, p) for p in ("t-inbox", "t-sink", "t-ckpt"))
    first = [("a", D(2019, 1, 1), "x"), ("a", D(2019, 1, 1), "x"), ("b", None, None)]
    second = [("c", D(2018, 1, 1), "late")]
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, inbox, first)
    _run(jobs.staging_append(jobs.file_stream(spark, inbox, schema), sink, ckpt))
    _run(jobs.staging_append(jobs.file_stream(spark, inbox, schema), sink, ckpt))
    _deliver(spark, inbox, second)
    _run(jobs.staging_append(jobs.file_stream(spark, inbox, schema), sink, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == sorted((*r, "1") for r in first + second)


def test_latest_per_key_ignores_late_older_edits(spark):
    inbox, sink, ckpt = (scratch_path(spark, p) for p in ("t-inbox", "t-sink", "t-ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, inbox, [("a", D(2019, 5, 1), "new"), (None, None, "undated")])
    _run(jobs.latest_per_key_stream(jobs.file_stream(spark, inbox, schema), ["k"], "edittm", sink, ckpt))
    _deliver(spark, inbox, [("a", D(2018, 1, 1), "old"), (None, D(2017, 6, 1), "mid")])
    _run(jobs.latest_per_key_stream(jobs.file_stream(spark, inbox, schema), ["k"], "edittm", sink, ckpt))
    got = sorted((tuple(r) for r in jobs.read_keyed_changes(spark, sink, ["k"]).collect()), key=repr)
    assert got == sorted([("a", D(2019, 5, 1), "new"), (None, D(2017, 6, 1), "mid")], key=repr)


def test_state_is_spread_over_the_stores_asked_for(spark):
    inbox, sink, ckpt = (scratch_path(spark, p) for p in ("t-inbox", "t-sink", "t-ckpt"))
    schema, tasks = spark.createDataFrame([], SCHEMA).schema, spark.conf.get("spark.sql.shuffle.partitions")
    assert jobs.stores_for(spark, 0) == 1 and jobs.stores_for(spark, jobs.STORE_ROWS + 1) == 2
    assert jobs.stores_for(spark, 10**9) == int(tasks)
    for rows in ([("a", None, "x y")], [("b", None, "y")]):
        _deliver(spark, inbox, rows)
        query = jobs.word_count_stream(jobs.file_stream(spark, inbox, schema), sink, ckpt, "v", stores=2)
        _run(query)
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == tasks
    assert {r.word: r.n for r in jobs.read_keyed_changes(spark, sink, ["word"]).collect()} == {"x": 1, "y": 2}


def test_months_are_counted_in_one_store(spark):
    inbox, sink, ckpt = (scratch_path(spark, p) for p in ("t-inbox", "t-sink", "t-ckpt"))
    _deliver(spark, inbox, [("a", D(2019, 5, 1), "x"), ("b", D(2019, 5, 2), "x"), ("c", None, "x")])
    query = jobs.row_counts_stream(jobs.file_stream(spark, inbox, spark.createDataFrame([], SCHEMA).schema), "edittm", sink, ckpt)
    _run(query)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 1
    assert {tuple(r)[:2] for r in jobs.read_keyed_changes(spark, sink, ["partition_date"]).collect()} == {("201905", 2), ("201701", 1)}
