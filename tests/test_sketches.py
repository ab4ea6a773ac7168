"""Approximate answers checked against exact ones computed on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from shardfold.plans import reports
from shardfold.sources.files import ParquetFolder


def test_distinct_keys_within_five_percent(spark, sf01):
    got = {r.table_name: r.est_keys for r in reports.approx_distinct_keys(spark, sf01).collect()}
    src = reports.folder(spark, sf01)
    for spec in reports.specs_of(src):
        if spec.keys:
            exact = reports.manifest_staging(src, spec).select(*spec.keys).distinct().count()
            assert abs(got[spec.name] - exact) <= 0.05 * exact


def test_version_quantile_ranks(spark, sf01):
    values = sorted(
        r.edittm for r in ParquetFolder(spark, sf01).table("adj_dtl_live").where(F.col("edittm").isNotNull()).collect()
    )
    n = len(values)
    for row in reports.approx_version_quantiles(spark, sf01).collect():
        first = values.index(row.edittm_q)
        last = n - 1 - values[::-1].index(row.edittm_q)
        target = row.q * n
        assert min(abs(first + 1 - target), abs(last + 1 - target)) <= 0.01 * n or first + 1 <= target <= last + 1
