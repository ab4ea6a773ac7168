"""Global order, positions and ranks without funnelling rows through one task.

``Window.orderBy(...)`` with no partition moves every row into a single task. These helpers
keep the work distributed:

* :func:`global_position` range-partitions on the order columns plus a unique row id (so even a
  key holding a third of the rows is split across partitions), sorts within partitions, and
  turns ``monotonically_increasing_id`` (partition index in the high bits, row index within the
  partition in the low 33 bits) into a dense position by adding the sizes of earlier partitions.
  The per-partition sizes are one row per partition, so their prefix sums are tiny.
* :func:`competition_rank` ranks through the histogram of distinct values: the rank of a value
  is 1 plus the number of rows with a greater value, a prefix sum over the histogram computed the
  same way, then joined back on the value (AQE broadcasts it or splits skewed join partitions).

The sorted intermediate is checkpointed into the cluster's checkpoint folder so both uses of it
see exactly the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: 1-based position of each row in the global ``order``.

    Rows that tie on ``order`` get consecutive positions in an unspecified order. The result is
    delivered partition by partition in global order.
    """
    checkpoint_root(df.sparkSession)
    uid, mid, pid, local = "__uid", "__mid", "__pid", "__local"
    keyed = df.withColumn(uid, F.monotonically_increasing_id())
    sort_cols = [*order, F.col(uid).asc()]
    ranged = (
        keyed.repartitionByRange(_partitions(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ranged.withColumn(pid, F.shiftright(F.col(mid), 33)).withColumn(local, F.col(mid).bitwiseAND(F.lit(_LOW_BITS)))
    sizes = located.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single small task computes the offsets.
    offsets = sizes.select(
        pid,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    positioned = located.join(F.broadcast(offsets), pid).withColumn(
        pos_col, (F.col("__offset") + F.col(local) + 1).cast("bigint")
    )
    return positioned.drop(uid, mid, pid, local, "__offset")


def _prefix_counts(hist: DataFrame, value: str, count: str, descending: bool) -> DataFrame:
    """For each distinct ``value``, the total ``count`` of values strictly before it in the order."""
    checkpoint_root(hist.sparkSession)
    direction = F.col(value).desc() if descending else F.col(value).asc()
    pid = "__pid"
    ranged = (
        hist.repartitionByRange(_partitions(hist), direction)
        .sortWithinPartitions(direction)
        .withColumn(pid, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(pid).agg(F.sum(count).alias("__n"))
    offsets = sizes.select(
        pid,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    within = Window.partitionBy(pid).orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(count).over(within), F.lit(0)))
    return local.join(F.broadcast(offsets), pid).select(
        value, (F.col("__offset") + F.col("__local")).cast("bigint").alias("__before")
    )


def competition_rank(
    df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True, materialize: bool = True
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` comes strictly earlier in the order.

    Equal values share a rank (SQL ``RANK``), so the column does not depend on tie order. The
    input is used twice (for the histogram and for the join back), so by default it is
    checkpointed once rather than computed twice.
    """
    checkpoint_root(df.sparkSession)
    base = df.checkpoint(eager=True) if materialize else df
    hist = base.groupBy(value).agg(F.count(F.lit(1)).alias("__count"))
    before = _prefix_counts(hist, value, "__count", descending)
    return base.join(before, value).withColumn(rank_col, (F.col("__before") + 1).cast("bigint")).drop("__before")
