"""Structured Streaming jobs: staging append, latest row per key, and running counts.

Sources are folders that receive files (Parquet by default) in any order; each query keeps its
progress and state in a checkpoint location, so stopping and restarting it resumes exactly
where it left off.

Sinks:

* Staging append uses the file sink, whose metadata log makes appends exactly-once across
  restarts: a batch either appears once or not at all.
* Keyed results (latest row per key, counts per month or word) are stateful aggregations in
  update mode. Each micro-batch appends only the keys it changed into that batch's own folder.
  A batch replayed after a restart recomputes the same rows from the same saved state, so a
  second copy changes nothing: the current table is the newest emitted row per key, read with
  :func:`read_keyed_changes`. Its size follows the number of changes, not of input rows.
  ``stores`` says over how many state stores the keys are spread (see :func:`state_stores`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shardfold.functions.temporal import DEFAULT_VERSION, TimeLike, month_partition, version_key
from shardfold.functions.text import java_split_spaces
from shardfold.operators.combine import LIVE, tag_provenance

BATCH_COL = "batch_id"
#: Rows that one state store is planned for; saving a store takes about as long as updating so many.
STORE_ROWS = 25_000


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of files arriving in ``path``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stores_for(spark: SparkSession, rows: int) -> int:
    """State stores for a stream that is expected to bring ``rows`` rows in all: at most one per shuffle partition."""
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // STORE_ROWS)))


@contextmanager
def state_stores(spark: SparkSession, stores: int | None) -> Iterator[None]:
    """Queries started inside spread their state over ``stores`` stores; None means one per shuffle partition.

    Every batch saves every store, however little changed in it. A checkpoint keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, stores or before)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staging_append(stream: DataFrame, sink_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append every arriving row to staging at ``sink_path``, tagged as live (``spark_isonline = '1'``)."""
    tagged = tag_provenance(stream, LIVE)
    writer = (
        tagged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def _keyed_sink(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{sink_path}/{BATCH_COL}={batch_id}")

    return write


def _start_keyed(updates: DataFrame, sink_path: str, checkpoint: str, available_now: bool, stores: int | None) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_sink(sink_path))
    )
    with state_stores(updates.sparkSession, stores):
        return _run(writer, available_now)


def read_keyed_changes(spark: SparkSession, sink_path: str, keys: Sequence[str]) -> DataFrame:
    """The current keyed table: for each key, the row from the newest batch that changed it."""
    changes = spark.read.parquet(sink_path)
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(F.col(BATCH_COL).desc())
    newest = changes.withColumn("__r", F.row_number().over(window)).where(F.col("__r") == 1)
    return newest.drop("__r", BATCH_COL)


def latest_per_key_stream(
    stream: DataFrame,
    keys: Sequence[str],
    version_col: str,
    sink_path: str,
    checkpoint: str,
    *,
    default_version: TimeLike = DEFAULT_VERSION,
    available_now: bool = True,
    stores: int | None = None,
) -> StreamingQuery:
    """Keep the newest row per key as rows arrive; a late, older edit never replaces a newer one.

    State holds one row per key: the maximum of (version key, other columns), which is the same
    rule as the batch dedup, so the result does not depend on arrival order.
    """
    others = [c for c in stream.columns if c not in keys]
    best = F.max(F.struct(version_key(stream, version_col, default_version).alias("__v"), *[F.col(f"`{c}`") for c in others]))
    updates = stream.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(best.alias("__best"))
    flat = updates.select(*keys, *[F.col(f"__best.`{c}`").alias(c) for c in others])
    return _start_keyed(flat, sink_path, checkpoint, available_now, stores)


def row_counts_stream(
    stream: DataFrame, version_col: str, sink_path: str, checkpoint: str, *, available_now: bool = True, stores: int | None = 1
) -> StreamingQuery:
    """Running row counts per month partition (``yyyyMM`` of the version, NULL to 201701); nothing is dropped as late.

    Tasks count their own rows first, and months are few, so one store holds the state of any number of rows.
    """
    counts = stream.groupBy(month_partition(stream, version_col).alias("partition_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _start_keyed(counts, sink_path, checkpoint, available_now, stores)


def word_count_stream(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    line_col: str = "line",
    *,
    available_now: bool = True,
    stores: int | None = None,
) -> StreamingQuery:
    """Running counts of space-separated tokens, with the same token rules as the batch word count."""
    words = stream.select(F.explode(java_split_spaces(F.col(line_col))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_keyed(counts, sink_path, checkpoint, available_now, stores)
