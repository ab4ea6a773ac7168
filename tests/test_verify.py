"""Content comparison on rows made up for the test."""

from __future__ import annotations

import pytest

from shardfold.plans.verify import compare_contents

COLUMNS = "a string, b string, partition_date string"


def test_swapped_nulls_and_copies_are_found(spark):
    source = [(None, "x", "1"), ("x", None, "2"), ("", None, "3"), ("y", "y", "4"), ("y", "y", "4"), ("gone", "z", "5"), ("s", "s", "6")]
    written = [("x", None, "1"), ("x", None, "2"), (None, None, "3"), ("y", "y", "4"), ("s", "s", "6"), ("new", "n", "7")]
    found = compare_contents(spark.createDataFrame(source, COLUMNS), spark.createDataFrame(written, COLUMNS).select("b", "partition_date", "a"))
    assert sorted(map(tuple, found.collect())) == [
        ("1", 1, 1, 1, 1, False), ("2", 1, 1, 0, 0, True), ("3", 1, 1, 1, 1, False), ("4", 2, 1, 1, 0, False), ("5", 1, 0, 1, 0, False), ("6", 1, 1, 0, 0, True),
    ]


def test_other_columns_are_refused(spark):
    rows = spark.createDataFrame([("a", "b", "1")], COLUMNS)
    with pytest.raises(ValueError, match="columns differ"):
        compare_contents(rows, rows.drop("b"))
