"""Streams that keep a published table current while others read it.

Every micro-batch publishes a new version of the table, so readers see it before or after a batch, never
between. Superseded versions are removed as the stream goes on, but for the newest few, which queries begun
earlier may still read. A batch repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardfold.functions.temporal import version_key
from shardfold.operators.combine import LIVE, ORIGIN_COL, tag_provenance
from shardfold.plans.jobs import to_ods
from shardfold.plans.upsert import PARTITION_COL, key_match, merge_rows
from shardfold.sources.lake import Lake
from shardfold.sources.registry import TableSpec
from shardfold.streaming.jobs import state_stores

BILL = ("locno", "owner_no", "bill_no")


def _start(stream: DataFrame, mode: str, load, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_into_ods(
    lake: Lake, name: str, stream: DataFrame, spec: TableSpec, checkpoint: str, *, keep: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Upsert live rows into month-partitioned ODS table ``name`` as they arrive, rewriting only the months concerned.

    Ties are settled by the rows' own values, so neither the order of arrival nor the size of batches matters.
    ``keep`` superseded versions stay for readers.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        columns = lake.read(name).columns
        ties = [c for c in columns if c not in (*spec.keys, ORIGIN_COL, PARTITION_COL, "ods_update_time")]
        merge_rows(lake, name, to_ods(batch, spec, None).select(*columns), spec, ties)
        lake.remove_superseded(name, keep)

    return _start(tag_provenance(stream, LIVE), "append", load, checkpoint, available_now)


def stream_incomplete_bills(
    lake: Lake,
    name: str,
    heads: DataFrame,
    lines: DataFrame,
    checkpoint: str,
    *,
    keep: int = 2,
    available_now: bool = True,
    stores: int | None = None,
) -> StreamingQuery:
    """Keep in ``name`` the bills of which only headers or only lines have arrived so far.

    A bill leaves when its other side arrives, however late, and never returns. State holds one row per bill: which
    sides were seen, and the earliest edit time. The table has ``locno``, ``owner_no``, ``bill_no``, ``problem``
    (`no_header` or `no_lines`) and ``since``. State is spread over ``stores`` stores, by default one per shuffle partition.
    """

    def seen(side: DataFrame, number: str, is_head: bool) -> DataFrame:
        def flag(value: bool, called: str) -> Column:
            return F.lit(value).alias(called)

        since = version_key(side, "edittm").alias("since")
        return side.select("locno", "owner_no", F.col(number).alias("bill_no"), flag(is_head, "head"), flag(not is_head, "line"), since)

    bills = seen(heads, "adj_no", True).unionByName(seen(lines, "stockadj_no", False)).groupBy(*BILL)
    bills = bills.agg(F.max("head").alias("head"), F.max("line").alias("line"), F.min("since").alias("since"))

    def load(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint()
        problem = F.when(F.col("line"), "no_header").otherwise("no_lines").alias("problem")
        rows = changed.where("head != line").select(*BILL, problem, "since")
        old = lake.maybe(name)
        if old is not None:
            rows = old.join(changed, key_match(old, changed, BILL), "left_anti").unionByName(rows)
        lake.publish(name, rows)
        lake.remove_superseded(name, keep)

    with state_stores(bills.sparkSession, stores):
        return _start(bills, "update", load, checkpoint, available_now)
