"""The lake: staging, ODS and ledger tables in one catalog database, published safely.

Every table the lake publishes is a **view over a versioned table**. A publish writes the new
rows into a fresh version table (``<name>__v<run>_<attempt>``), and only once that write has
committed does ``CREATE OR REPLACE VIEW`` point the name at it. Readers therefore see the
complete old version or the complete new one, never an empty or half-written table, and a
failed write leaves the old version in place. Partitioned versions keep their own partition
metadata, so pruning works through the view, single partitions included.

A rerun with the same ``run_key`` finds a version that an interrupted run finished but did not
swap in, and swaps it in instead of rebuilding it. Superseded versions are kept for the table
owner's retention policy, and ``remove_superseded`` deletes only what the same lake object wrote. Versions
are external tables: dropping one leaves its files, which later versions may share, and
``unused_folders`` lists those that no version needs any more.

Ledgers and logs are plain append-only tables: appending creates them when absent.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.session import scratch_path

VERSION_PROPERTY = "shardfold.version"
#: Set on a version once all its rows and partitions are in place: the job that wrote it, and when.
JOB_PROPERTY, WRITTEN_PROPERTY = "shardfold.job", "shardfold.written"
#: Of a version that shares files with an earlier one: that version, and the partition column and values it does not share.
BASE_PROPERTY, REPLACED_PROPERTY = "shardfold.base", "shardfold.replaced"
ROWS_PROPERTY = "shardfold.rows"

Listener = Callable[[str, str], None]


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def _folder() -> Column:
    """The folder of the file a row is read from."""
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")


def _key(run_key: str | None) -> str:
    """The run key as it appears in version names; the catalog stores names in lower case."""
    if run_key is None:
        return "adhoc"
    return re.sub(r"[^A-Za-z0-9]", "", str(run_key)).lower() or "adhoc"


class Lake:
    """Tables of one catalog database, optionally at an explicit shared location."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, listener: Listener | None = None):
        self.spark = spark
        self.database = _ident(database)
        self.listener = listener
        self._written: dict[str, None] = {}  # versions begun by this object, finished or not, oldest first
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "lake", listener: Listener | None = None) -> "Lake":
        """A fresh database under the cluster's checkpoint folder, for one run."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"shardfold_{_ident(purpose)}_{tag}", scratch_path(spark, f"{purpose}-db"), listener)

    def with_listener(self, listener: Listener | None) -> "Lake":
        clone = object.__new__(Lake)
        clone.spark, clone.database, clone.listener, clone._written = self.spark, self.database, listener, self._written
        return clone

    # -- naming ---------------------------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_ident(name)}`"

    def _emit(self, event: str, name: str) -> None:
        if self.listener is not None:
            self.listener(event, name)

    # -- reading --------------------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_ident(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def maybe(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def current_version(self, name: str) -> str | None:
        """The version table the name points at, or None when it was never published."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{VERSION_PROPERTY}')").collect()
        value = rows[0]["value"] if rows else None
        return value if value and self.spark.catalog.tableExists(f"{self.database}.{value}") else None

    def versions(self, name: str, run_key: str | None = None) -> list[str]:
        """Committed version tables of ``name`` (for one run when ``run_key`` is given), oldest first."""
        prefix = (f"{_ident(name)}__v{_key(run_key)}_" if run_key is not None else f"{_ident(name)}__v").lower()
        tables = self.spark.catalog.listTables(self.database)
        return sorted(t.name for t in tables if t.name.startswith(prefix))

    def partitions(self, name: str) -> list[str]:
        """Partition values of the current version (metadata only)."""
        version = self.current_version(name)
        if version is None:
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(version)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def file_profile(self, name: str, partition_col: str = "partition_date") -> DataFrame:
        """Files, bytes and rows per partition of the current version, from the files themselves.

        Uses the file source's hidden ``_metadata`` columns, so no data column is read; one
        aggregation per file, then one per partition.
        """
        version = self.current_version(name)
        if version is None:
            raise ValueError(f"{name} has never been published")
        table = self.spark.table(self.qualified(version))
        per_file = table.groupBy(
            F.col(partition_col), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
        ).agg(F.count(F.lit(1)).alias("rows"))
        return per_file.groupBy(partition_col).agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.max("rows").cast("bigint").alias("max_file_rows"),
        )

    def row_count(self, name: str) -> int:
        """Rows of the current version of ``name``, counted once and then stored with the version.

        A version that shares most partitions with an earlier one, whose rows are known, is not counted whole: only
        the partitions that differ are, in both.
        """
        version = self.current_version(name)
        if version is None:
            raise ValueError(f"{name} has never been published")
        stored = self.properties(version)
        if ROWS_PROPERTY in stored:
            return int(stored[ROWS_PROPERTY])
        base, known = stored.get(BASE_PROPERTY), None
        if base and self.exists(base):
            column, replaced = json.loads(stored[REPLACED_PROPERTY])
            if 2 * len(replaced) < len(self.partitions(name)):
                known = self.properties(base).get(ROWS_PROPERTY)
        if known is None:
            rows = self.read(version).count()
        else:
            now, before = (self.read(v).where(F.col(column).isin(replaced)).count() for v in (version, base))
            rows = int(known) + now - before
        self.set_properties(version, {ROWS_PROPERTY: rows})
        return rows

    def location(self) -> str:
        """The folder of the database, which holds a folder for every version."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def unused_folders(self, name: str) -> DataFrame:
        """(folder) of every stored version's or partition's files of ``name`` that no kept version reads.

        Run it after dropping superseded versions, while nothing is being published.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        unused = files.load(f"{self.location()}/{_ident(name).lower()}__v*").select(_folder()).distinct()
        for version in self.versions(name):
            unused = unused.join(self.spark.table(self.qualified(version)).select(_folder()).distinct(), "folder", "left_anti")
        return unused

    # -- writing --------------------------------------------------------------------------------

    def _swap(self, name: str, version: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') "
            f"AS SELECT * FROM {self.qualified(version)}"
        )
        self._emit("published", name)

    def properties(self, version: str) -> dict[str, str]:
        """What is stored about a version, the caller's own properties included."""
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(version)}").collect()}

    def set_properties(self, version: str, properties: Mapping[str, object]) -> None:
        """Store facts about a version, all in one step."""
        listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(version)} SET TBLPROPERTIES ({listed})")

    def _completion(self, version: str) -> tuple[str, int] | None:
        """The job that completed ``version`` and when, or None for one left half-written."""
        found = self.properties(version)
        return (found[JOB_PROPERTY], int(found[WRITTEN_PROPERTY])) if WRITTEN_PROPERTY in found else None

    def recover(self, name: str, run_key: str | None, job: str = "") -> str | None:
        """Finish a publish of ``job`` in run ``run_key`` that completed its version but stopped before the swap.

        Half-written versions, those of other jobs, and any not newer than the current version are
        left alone. Returns the version published now, or None when there was nothing to finish.
        """
        if run_key is None:
            return None
        current = self.current_version(name)
        since = (self._completion(current) or ("", 0))[1] if current else 0
        complete = [(done[1], v) for v in self.versions(name, run_key) if (done := self._completion(v)) and done[0] == job]
        written, version = max(complete, default=(0, None))
        if version is None or written <= since:
            return None
        self._swap(name, version)
        return version

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        run_key: str | None = None,
        rebalance: bool = True,
        before_swap: Callable[[str], None] | None = None,
        job: str = "",
        properties: Mapping[str, object] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and swap the name to it.

        With ``partition_by``, rows are routed to their partitions and every partition of the
        old version disappears from view, months absent from ``df`` included. ``rebalance``
        asks AQE to size the files per partition, splitting a skewed month across tasks
        instead of writing one file per task per month. ``before_swap`` may finish the new
        version (for example attach partitions) before readers can see it. ``job`` names the work
        that may recover this version if it stops before the swap. ``properties`` are stored with the
        version, so readers see them change together with the rows.
        """
        version = f"{_ident(name)}__v{_key(run_key)}_{uuid.uuid4().hex[:8]}".lower()
        out = df
        if partition_by and rebalance:
            out = out.hint("rebalance", *partition_by)
        writer = out.write.format("parquet").mode("errorifexists").option("path", f"{self.location()}/{version}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written[version] = None
        self._emit("write_started", name)
        writer.saveAsTable(self.qualified(version))
        if before_swap is not None:
            before_swap(version)
        self.set_properties(version, {**(properties or {}), JOB_PROPERTY: job, WRITTEN_PROPERTY: time.time_ns()})
        self._emit("written", name)
        self._swap(name, version)
        return version

    def _partition_location(self, version: str, column: str, value: str) -> str:
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(version)} PARTITION ({column} = '{value}')")
        return next(row["data_type"] for row in about.collect() if row["col_name"] == "Location")

    def replace_partitions(
        self, name: str, df: DataFrame, replaced: Collection[str], partition_col: str = "partition_date", **options: object
    ) -> str:
        """Publish a version in which ``df`` is all there is in the partitions ``replaced``.

        Every other partition is attached with the files it has, which are immutable and outlive the
        version that wrote them. ``options`` are those of :meth:`publish`.
        """
        current = self.current_version(name)
        if current is None:
            raise ValueError(f"{name} has never been published")
        kept = sorted(set(self.partitions(name)) - set(replaced))
        places = {value: self._partition_location(current, partition_col, value) for value in kept}

        def attach(version: str) -> None:
            if places:
                listed = " ".join(f"PARTITION ({partition_col} = '{value}') LOCATION '{place}'" for value, place in places.items())
                self.spark.sql(f"ALTER TABLE {self.qualified(version)} ADD IF NOT EXISTS {listed}")

        shared = {BASE_PROPERTY: current, REPLACED_PROPERTY: json.dumps([partition_col, sorted(replaced)])}
        properties = {**(options.pop("properties", None) or {}), **shared}
        return self.publish(name, df, partition_by=[partition_col], before_swap=attach, properties=properties, **options)

    def restore(self, name: str, version: str) -> None:
        """Point ``name`` back at a stored version of it."""
        if self.current_version(name) != version:
            self._swap(name, version)

    def _stored_folders(self, version: str) -> set[str]:
        """The folders that hold the finished files written for ``version``, by their names alone."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location()}/{version}")
        fs, found = root.getFileSystem(self.spark._jsc.hadoopConfiguration()), set()
        folders = [root] if fs.exists(root) else []
        while folders:
            folder = folders.pop()
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if status.isDirectory() and not name.startswith(("_", ".")):
                    folders.append(status.getPath())
                elif name.endswith(".parquet"):
                    found.add(folder.toUri().toString())
        return found

    def remove_superseded(self, name: str, keep: int = 0) -> list[str]:
        """Drop the versions of ``name`` that this object wrote and replaced, and delete files only they use.

        Versions of earlier runs stay, as do files that a kept version reads. Queries that began
        before the last publish may still be reading the old files, so call this once they are over, or
        ``keep`` as many of the newest superseded versions as are published while a query runs.
        Returns the folders deleted.
        """
        current = self.current_version(name)
        old = [v for v in self._written if v.startswith(f"{_ident(name)}__v".lower()) and v != current]
        old = old[: max(len(old) - keep, 0)]
        if not old:
            return []
        for version in old:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")
        used = {file.rsplit("/", 1)[0] for v in self.versions(name) for file in self.spark.table(self.qualified(v)).inputFiles()}
        gone = sorted({folder for version in old for folder in self._stored_folders(version)} - used)
        for folder in gone:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.spark._jvm.java.net.URI(folder))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        for version in old:
            if not any(f"/{version}" in folder for folder in used):
                del self._written[version]
        return gone

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table from ``df``'s columns when it is absent."""
        df.write.format("parquet").mode("append").saveAsTable(self.qualified(name))
