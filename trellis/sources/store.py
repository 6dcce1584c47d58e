"""Snapshots, joint publication and run records for the jobs' outputs.

A job never overwrites a table it reads. Each result is written as a new
snapshot folder; a commit then makes a set of snapshots current at once by
appending one small record to the publication log. Readers take the latest
commit, so they see either every table of a commit or none of them.

Runs record their parameters and finished steps next to their snapshots, so
a run restarted after a stop reuses what it already wrote and carries on
from the first unfinished step with the same parameters. All records are
written and read with Spark, so the store works on any file system Spark
can write to. It assumes one writer per store at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Found = TypeVar("Found")

_RECORD = T.StructType([T.StructField("payload", T.StringType(), False)])
_LOG = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("run_id", T.StringType(), True),
])


def _read_if_written(read: Callable[[], Found]) -> Found | None:
    """What `read` returns, or None when its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_record(spark: SparkSession, path: str, values: dict) -> None:
    """Write a small JSON record as one file; it appears when the write commits."""
    spark.createDataFrame([(json.dumps(values, default=str),)], _RECORD).coalesce(1).write.mode(
        "overwrite"
    ).json(path)


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The record at `path`, or None when it was never committed."""
    row = _read_if_written(lambda: spark.read.schema(_RECORD).json(path).first())
    return None if row is None else json.loads(row["payload"])


class TableStore:
    """Versioned tables under one root folder, with a joint publication log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot_path(self, table: str, version: str) -> str:
        return f"{self.root}/tables/{table}/{version}"

    def write_snapshot(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None) -> str:
        path = self.snapshot_path(table, version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit_log(self) -> DataFrame | None:
        """The publication log (table_name, path, run_id, commit); None before the first commit."""
        schema = T.StructType(_LOG.fields + [T.StructField("commit", T.LongType(), True)])
        return _read_if_written(lambda: self.spark.read.schema(schema).json(f"{self.root}/_commits"))

    def last_commit(self) -> int:
        log = self.commit_log()
        if log is None:
            return 0
        top = log.agg(F.max("commit").alias("c")).first()["c"]
        return 0 if top is None else int(top)

    def publish(self, paths: dict[str, str], run_id: str | None = None, commit: int | None = None) -> int:
        """Make the given snapshots current together; returns the commit number."""
        commit = self.last_commit() + 1 if commit is None else commit
        rows = [(name, path, run_id) for name, path in paths.items()]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("overwrite").json(
            f"{self.root}/_commits/commit={commit}"
        )
        return commit

    def publish_once(self, paths: dict[str, str], run_id: str) -> int:
        """Publish a run's snapshots unless the run already has a commit; returns its commit.

        One read of the log decides, so a run restarted after it published
        finds its commit and adds none.
        """
        log = self.commit_log()
        top = 0
        if log is not None:
            row = log.agg(
                F.max(F.when(F.col("run_id") == run_id, F.col("commit"))).alias("mine"),
                F.max("commit").alias("top"),
            ).first()
            if row["mine"] is not None:
                return int(row["mine"])
            top = 0 if row["top"] is None else int(row["top"])
        return self.publish(paths, run_id, commit=top + 1)

    def commit_of(self, run_id: str) -> int | None:
        """The commit that published a run; None if it has not been published."""
        log = self.commit_log()
        return None if log is None else log.where(F.col("run_id") == run_id).agg(F.max("commit").alias("c")).first()["c"]

    def published(self) -> dict[str, str]:
        """Current snapshot path of every published table."""
        log = self.commit_log()
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(F.max_by("path", "commit").alias("path"))
        return {r["table_name"]: r["path"] for r in latest.collect()}


class RunLog:
    """Parameters and finished steps of one run, kept beside its snapshots.

    The step records are read once, in one job, when first needed; later
    lookups and the records this process writes are kept in memory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._steps: dict[str, dict] | None = None

    def start(self, params: dict) -> dict:
        """Record the run's parameters, or return those of the run being resumed."""
        recorded = read_record(self.spark, f"{self.folder}/_run")
        if recorded is not None:
            return recorded
        write_record(self.spark, f"{self.folder}/_run", params)
        self._steps = {}
        return params

    def _records(self) -> dict[str, dict]:
        if self._steps is None:
            rows = _read_if_written(
                lambda: self.spark.read.schema(_RECORD).json(f"{self.folder}/_steps/*")
                .select("payload", F.col("_metadata.file_path").alias("path"))
                .collect()
            )
            self._steps = {r["path"].rstrip("/").split("/")[-2]: json.loads(r["payload"]) for r in rows or []}
        return self._steps

    def finished(self, step: str) -> dict | None:
        return self._records().get(step)

    def finish(self, step: str, values: dict) -> None:
        write_record(self.spark, f"{self.folder}/_steps/{step}", values)
        self._records()[step] = json.loads(json.dumps(values, default=str))


class StopRequested(RuntimeError):
    """Raised to stop a run after a given step (for staged or tested restarts)."""
