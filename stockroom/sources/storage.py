"""Writing tables and publishing sets of tables together.

Jobs that produce tables write them under the cluster's shared folder, the one the
session names in ``spark.checkpoint.dir``.  Every run gets a fresh folder, so no
run ever overwrites a path that a plan is still reading, and a retried task simply
rewrites its own part files.

A *table set* is a folder of immutable versions plus a manifest per version that
names each table's data path, schema and row count.  A version becomes current only
when its manifest is written, after all of its tables are complete, so readers see
either the whole old set or the whole new one.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as configured in ``spark.checkpoint.dir``.

    Set it when the session is built: every executor must reach it, so no machine-local
    folder can stand in for it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("build the session with spark.checkpoint.dir set to a folder that every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/stockroom-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/stockroom-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it scanned back.

    The returned DataFrame reads the written files, so it also cuts the lineage of
    whatever computed them.  ``sort_within`` clusters rows inside each file so that
    Parquet min/max statistics can skip row groups on lookups by that key.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one small JSON record as a single text file through Spark's writers."""
    spark.createDataFrame([(json.dumps(record, ensure_ascii=False),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def read_text_record(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0])


class TableSet:
    """Versioned set of tables published together through manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def publish(self, tables: dict[str, DataFrame], counts: dict[str, int] | None = None,
                paths: dict[str, str] | None = None, meta: dict | None = None) -> dict:
        """Write every table (unless already written at ``paths``), then the manifest.

        Returns the manifest.  Until the manifest is written the previous version
        stays current, so a failure part-way publishes nothing.
        """
        version = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        entries = {}
        for name, df in tables.items():
            path = (paths or {}).get(name) or f"{self.root}/v-{version}/{name}"
            if not (paths and name in paths):
                df.write.mode("errorifexists").parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
            n = (counts or {}).get(name)
            if n is None:
                n = written.count()
            entries[name] = {"path": path, "schema": df.schema.json(), "rows": int(n)}
        manifest = {"version": version, "tables": entries, "meta": meta or {}}
        write_text_record(self.spark, f"{self._manifests()}/{version}", manifest)
        return manifest

    def current(self) -> dict | None:
        """The newest manifest, or None when nothing was published."""
        try:
            rows = self.spark.read.text(f"{self._manifests()}/*").collect()
        except AnalysisException as error:
            # Any other failure must stop the caller, which would start from an empty table otherwise.
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        manifests = [json.loads(r[0]) for r in rows]
        return max(manifests, key=lambda m: m["version"]) if manifests else None

    def table(self, name: str) -> DataFrame:
        manifest = self.current()
        if manifest is None or name not in manifest["tables"]:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        entry = manifest["tables"][name]
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(entry["path"])
