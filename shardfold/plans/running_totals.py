"""The monthly adjustment report, kept up to date by what each load brings.

A load changes the totals of the bills it touches and of no others. Their old amounts are taken back and
their new ones added, so the report is never summed from all lines again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.plans.bills import current_heads, current_lines, monthly_totals
from shardfold.plans.incremental import LOADED_UNTIL, loaded_until
from shardfold.plans.upsert import PARTITION_COL, merge_rows
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec

REPORT, LINES, HEADS = "monthly_report", "monthly_report_lines", "monthly_report_heads"
GROUP, AMOUNTS = ("partition_date", "locno", "adj_type"), ("lines", "gained_qty", "lost_qty")


def _merged(lake: Lake, name: str, base: str | None, new: DataFrame, spec: TableSpec, tie: str, run_key: str) -> str:
    if base is None:
        return lake.publish(name, new, partition_by=[PARTITION_COL], run_key=run_key)
    lake.restore(name, base)
    return merge_rows(lake, name, new, spec, [tie], run_key=run_key)


def update_monthly_report(
    lake: Lake, lines: DataFrame, heads: DataFrame, line_spec: TableSpec, head_spec: TableSpec, run_ts: dt.datetime
) -> DataFrame:
    """Bring the stored report up to ``run_ts`` with the staged ``lines`` and ``heads`` that arrived since the last run.

    The report's published version names the versions of lines and headers it was summed from. A stopped run
    leaves them as they were named, and its repetition starts from there, so nothing counts twice. A run already
    in the report changes nothing. Returns the stored report.
    """
    since, _ = loaded_until(lake, REPORT)
    if since is not None and since >= run_ts:
        return lake.read(REPORT)
    run_key = run_ts.strftime("%Y%m%dT%H%M%S")
    stored = lake.properties(lake.current_version(REPORT)) if since else {}
    before = {name: stored.get(f"shardfold.{name}") for name in (LINES, HEADS)}
    new_lines, new_heads = current_lines(lines, line_spec).checkpoint(), current_heads(heads, head_spec).checkpoint()
    after = {
        LINES: _merged(lake, LINES, before[LINES], new_lines, line_spec, "adj_qty", run_key),
        HEADS: _merged(lake, HEADS, before[HEADS], new_heads, head_spec, "adj_type", run_key),
    }
    current = [lake.read(after[name]) for name in (LINES, HEADS)]
    if since is None:
        changed = monthly_totals(*current)
    else:
        touched = new_lines.select("locno", "owner_no", F.col("stockadj_no").alias("bill_no"))
        touched = touched.union(new_heads.select("locno", "owner_no", "adj_no")).distinct().checkpoint()
        replaced = monthly_totals(*[lake.read(before[name]) for name in (LINES, HEADS)], touched)
        taken_back = replaced.select(*GROUP, *[(-F.col(c)).alias(c) for c in AMOUNTS])
        changed = monthly_totals(*current, touched).unionByName(taken_back).unionByName(lake.read(REPORT))
    report = changed.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in AMOUNTS]).where("lines > 0")
    progress = {LOADED_UNTIL: run_ts.isoformat(), "shardfold.loaded_rows": 0} | {f"shardfold.{n}": v for n, v in after.items()}
    version = lake.publish(REPORT, report, run_key=run_key, properties=progress)
    return lake.read(version)
