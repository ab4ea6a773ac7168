"""Session helpers: where scratch data may live, and a local session for tests and demos."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Scratch tables and checkpoints go here because every executor can reach it; a machine-local
    temporary folder would vanish with the executor that wrote it.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's scratch output."""
    return f"{checkpoint_root(spark)}/shardfold/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_steps(spark: SparkSession, batch_bytes: int = 4 << 20) -> Iterator[None]:
    """For work in many steps, each of which ends in a checkpoint or a stored table.

    No step needs the shuffle files of those before it, so Spark deletes them as each step ends instead of
    keeping them until memory is short. Long texts reach Python ``batch_bytes`` at a time.
    """
    wanted = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def local_session(app_name: str = "shardfold", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tested under.

    AQE stays on so shuffle partitions are coalesced and skewed joins split at run time.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a large cluster, sized from the input volume and the executor cores.

    * Shuffle partitions: enough for about ``partition_bytes`` of input per reduce task, never
      fewer than two waves of tasks; AQE then coalesces small ones and splits skewed ones.
    * Scan splits of ``partition_bytes`` so every core gets work from large Parquet files.
    * Broadcasts stay behind the planner's size check (64 MiB here); beyond it joins shuffle.
    * Counts, minima and maxima answered from Parquet footers where a plan allows it.
    * Streaming state in RocksDB, off the executor heap, since per-key state grows with the keys.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.scheduler.mode": "FAIR",
    }
