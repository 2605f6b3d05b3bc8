"""Run-versioned layer storage with all-or-nothing publication.

Plain Parquet has no transactions, and overwriting a path that a plan is still reading
destroys the data. So every refresh writes into a new run folder and then publishes the run by
adding one row to the store's manifest. Readers resolve all tables through the latest published
run, so they see either the previous complete run or the new one, never a mix; a run that fails
before publishing leaves nothing visible.

A manifest row names the folders that make up each table. Small tables have one. The shipment
tables have a snapshot and the changed rows of the runs since: the newest row of a shipment
counts, and a run costs what it changes, not what is stored. `compact` replaces such a chain by
one new snapshot.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from shipflow.operators.merge import latest_per_key, ntz_literal
from shipflow.schemas import FACT_KEY, FACT_TABLES, LAYER_TABLES, stored_schema

PARTS = MapType(StringType(), ArrayType(StringType()))
MANIFEST_SCHEMA = StructType(
    [
        StructField("run_seq", LongType(), False),
        StructField("run_id", StringType(), False),
        StructField("run_ts", TimestampNTZType(), False),
        StructField("last_batch", LongType(), True),
        StructField("rules", StringType(), True),
        StructField("parts", PARTS, True),
        StructField("withdrawn", ArrayType(ArrayType(LongType())), True),
        StructField("trigger", LongType(), True),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's `spark.checkpoint.dir`.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh local
    folder is created and set as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="shipflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root; never reused."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/shipflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class PublishedRun:
    """One row of the manifest.

    `parts` maps "layer.table" to the run folders that hold it, oldest first; `withdrawn` lists
    ranges of landing runs that count as never landed; `trigger` is the last streaming trigger
    whose rows are in.
    """

    run_seq: int
    run_id: str
    run_ts: datetime
    last_batch: int | None = None
    rules: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    withdrawn: list[list[int]] = field(default_factory=list)
    trigger: int | None = None


def _published(row: Row) -> PublishedRun:
    return PublishedRun(**{name: row[name] for name in MANIFEST_SCHEMA.names})


def newest_rows(snapshot: DataFrame, changes: list[DataFrame], key: str = FACT_KEY) -> DataFrame:
    """A snapshot with later changes applied: the last change of a key replaces its row, or removes it.

    Only the changes are shuffled to find each key's last one. The snapshot's rows stay where they are
    while the changes are small enough for Spark to broadcast their keys.
    """
    numbered = reduce(DataFrame.unionByName, [df.withColumn("_part", F.lit(i)) for i, df in enumerate(changes)])
    last = latest_per_key(numbered, [key], ["_part"]).drop("_part")
    return snapshot.join(numbered.select(key), key, "left_anti").unionByName(last).where(~F.coalesce("_deleted", F.lit(False)))


class LayerStore:
    """Layer tables under one root folder: `<root>/<layer>/<table>/run=<run_id>/`. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def table_path(self, run_id: str, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    def declare(self) -> None:
        """Create the store if absent; safe to repeat. Its tables then read as empty, with their schemas."""
        if not self._exists(self.manifest_path):
            self.spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{self.manifest_path}/seq=0")

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)
            return True
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def latest(self) -> PublishedRun | None:
        """The most recently published run, or None before the first publication."""
        if not self._exists(self.manifest_path):
            return None
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        row = manifest.orderBy(F.col("run_seq").desc()).first()
        if row is None:
            return None
        return _published(row)

    def read(self, layer: str, table: str, run: PublishedRun | None = None, stored: bool = False) -> DataFrame:
        """A layer table as of a published run (the latest by default); empty before any run.

        With `stored`, the columns that the store keeps beside the table's own come along.
        """
        run = run or self.latest()
        schema = stored_schema(layer, table)
        parts = run.parts.get(f"{layer}.{table}", []) if run else []
        frames = [self.spark.read.schema(schema).parquet(self.table_path(part, layer, table)) for part in parts]
        if not frames:
            df = self.spark.createDataFrame([], schema)
        elif len(frames) == 1:
            df = frames[0].where(~F.coalesce("_deleted", F.lit(False))) if "_deleted" in schema.names else frames[0]
        else:
            df = newest_rows(frames[0], frames[1:])
        return df.drop("_deleted") if stored else df.select(*LAYER_TABLES[layer][table].names)

    def write(self, df: DataFrame, run_id: str, layer: str, table: str) -> DataFrame:
        """Write one table, or the changed rows of one, for an unpublished run; return it read back.

        Reading back cuts the lineage, so later layers start from the written files instead of
        recomputing the plan that produced them. Columns of the store that `df` lacks are NULL.
        """
        path = self.table_path(run_id, layer, table)
        schema = stored_schema(layer, table)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns}
        df.withColumns(missing).select(*schema.names).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return self.spark.read.schema(schema).parquet(path)

    def publish(self, run_id: str, run_ts: datetime, parts: dict[str, list[str]], **labels) -> PublishedRun:
        """Make a fully written run visible to readers, all tables at once.

        The manifest entry of a run number can be written only once, so of two runs that were started
        together one fails here instead of hiding the other.
        """
        latest = self.latest()
        run = PublishedRun((latest.run_seq + 1) if latest else 1, run_id, run_ts, parts=parts, **labels)
        row = self.spark.createDataFrame([tuple(getattr(run, name) for name in MANIFEST_SCHEMA.names)], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.manifest_path}/seq={run.run_seq}")
        return run

    def compact(self) -> PublishedRun:
        """Replace the folders of each shipment table by one snapshot, published together, rows unchanged.

        Where the last run wrote every stored shipment again, its folder is the snapshot already. The replaced folders stay for readers that still use them; see `keep_newest`.
        """
        run = self.latest()
        chains = [(layer, table) for layer, table in FACT_TABLES if len(run.parts.get(f"{layer}.{table}", [])) > 1]
        if not chains:
            return run
        run_id = new_run_id()
        parts = dict(run.parts)
        for layer, table in chains:
            *earlier, last = parts[f"{layer}.{table}"]
            if self._replaces(layer, table, earlier, last):
                parts[f"{layer}.{table}"] = [last]
            else:
                self.write(self.read(layer, table, run, stored=True), run_id, layer, table)
                parts[f"{layer}.{table}"] = [run_id]
        return self._again(run, run_id, parts)

    def _replaces(self, layer: str, table: str, earlier: list[str], last: str) -> bool:
        """Whether the run `last` wrote every shipment of the earlier ones. Keys are compared only if it wrote enough rows for that."""
        schema = stored_schema(layer, table)
        newest, *older = (self.spark.read.schema(schema).parquet(self.table_path(part, layer, table)).select(FACT_KEY) for part in (last, *earlier))
        rows = newest.count()
        return all(df.count() <= rows for df in older) and all(df.join(newest, FACT_KEY, "left_anti").isEmpty() for df in older)

    def _newest_states(self, refreshes: int) -> list[PublishedRun]:
        """The published states of the newest refreshes, newest first; a refresh has several if it was compacted."""
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        clocks = manifest.select("run_ts").distinct().orderBy(F.col("run_ts").desc()).limit(refreshes)
        rows = manifest.join(F.broadcast(clocks), "run_ts", "left_semi").orderBy(F.col("run_seq").desc()).collect()
        return [_published(row) for row in rows]

    def _folders(self, run: PublishedRun) -> list[str]:
        return [self.table_path(part, *name.split(".")) for name, ids in run.parts.items() for part in ids]

    def restore(self, run_ts: datetime) -> PublishedRun:
        """Put all layers back to the refresh with this clock, together. Raises if it is no longer kept."""
        latest = self.latest()
        if latest is not None and latest.run_ts == run_ts:
            return latest
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        row = manifest.where(F.col("run_ts") == ntz_literal(run_ts)).orderBy(F.col("run_seq").desc()).first()
        if row is None or not all(self._exists(path) for path in self._folders(_published(row))):
            raise LookupError(f"no refresh of {run_ts} is kept")
        return self._again(_published(row), row["run_id"], row["parts"])

    def _again(self, run: PublishedRun, run_id: str, parts: dict[str, list[str]]) -> PublishedRun:
        """Publish a refresh again from other folders."""
        labels = {name: getattr(run, name) for name in ("last_batch", "rules", "withdrawn", "trigger")}
        return self.publish(run_id, run.run_ts, parts, **labels)

    def keep_newest(self, refreshes: int, replaced: bool = False) -> None:
        """Remove the files that none of the newest refreshes uses, as far as this object wrote them.

        With `replaced`, what those refreshes were before a compaction stays too, for readers that still use it.
        """
        states = self._newest_states(refreshes)
        if not replaced:
            states = list({run.run_ts: run for run in reversed(states)}.values())
        kept = {path for run in states for path in self._folders(run)}
        self._remove([path for path in self._written if path not in kept])

    def _remove(self, paths: list[str]) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in paths:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self._written.discard(path)


def new_run_id() -> str:
    return f"{datetime.now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"


SNAPSHOT_MANIFEST = StructType(
    [
        StructField("snapshot_seq", LongType(), False),
        StructField("snapshot_id", StringType(), False),
        StructField("published_at", TimestampNTZType(), False),
    ]
)


def publish_snapshot(df: DataFrame, root: str, partition_by: str) -> str:
    """Write a complete snapshot folder partitioned by one column, then switch readers to it.

    Rows are range-partitioned on (partition column, then all other columns' hash order), so
    each task writes one or two partition folders and a large partition value is split across
    many tasks instead of landing in one. The previous snapshot stays in place; if writing
    fails the manifest is not touched and readers keep the previous snapshot.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    snapshot_id = new_run_id()
    path = f"{root}/snapshot={snapshot_id}"
    ordered = df.repartitionByRange(F.col(partition_by), F.xxhash64(*[F.col(c) for c in df.columns]))
    ordered.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    manifest = f"{root}/_manifest"
    try:
        seq = spark.read.schema(SNAPSHOT_MANIFEST).parquet(manifest).agg(F.max("snapshot_seq")).first()[0] or 0
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        seq = 0
    row = [(seq + 1, snapshot_id, datetime.now())]
    spark.createDataFrame(row, SNAPSHOT_MANIFEST).coalesce(1).write.mode("append").parquet(manifest)
    return path


def read_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The latest published snapshot under `root`, read with an explicit schema."""
    root = root.rstrip("/")
    latest = (
        spark.read.schema(SNAPSHOT_MANIFEST).parquet(f"{root}/_manifest").orderBy(F.col("snapshot_seq").desc()).first()
    )
    if latest is None:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return spark.read.schema(schema).parquet(f"{root}/snapshot={latest['snapshot_id']}")
