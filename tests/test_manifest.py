"""Manifest parsing and checks, on manifests built here with deliberate mistakes."""

from __future__ import annotations

import pytest
from shardfold.plans.reports import folder
from shardfold.sources.files import text_scan
from shardfold.sources.registry import TableSpec, read_manifest
from shardfold.session import scratch_path


def test_manifest_fields(spark):
    rows = spark.createDataFrame(
        [("t1", "a:b", "null", "3", "", "", ""), ("t2", "", "edittm", "1", "edittm", "2019/01/31", "2019/04/01")],
        "name string, key_cols string, version_col string, mode string, slice_col string, lower_bound string, upper_bound string",
    )
    first, second = read_manifest(rows)
    assert first == TableSpec("t1", ("a", "b"), None, "3", None, None, None)
    assert second.keys == () and second.version_col == "edittm" and second.sliced


def test_text_scan_keeps_lines_exactly(spark):
    path = scratch_path(spark, "t-text")
    # Made-up lines with a carriage return, tabs, an empty line and wide spaces.
    lines = ["a\rb", "\ttab\t", "", "  ", "全角　space"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(2).write.text(path)
    assert sorted(r.line for r in text_scan(spark, path).collect()) == sorted(lines)
