"""Batch sinks: tables under the shared folder.

* :func:`job_folder`: a fresh folder for one run of a job.
* :func:`write_outputs`: several named outputs of one job, each its own
  table (a side output is written apart from the main output).
* :class:`UpsertTable`: a keyed table kept as versions; applying a batch
  writes version ``n`` from version ``n - 1`` and the batch, so re-applying
  the same batch (a replay) rewrites the same version and leaves the table
  unchanged.
* :class:`RunLog`: a log that later runs add to; a repeated run adds nothing.
"""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqflow.session import path_exists, shared_dir

VERSION_COL = "version"


def job_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/tables/{job}/{uuid.uuid4().hex}"


def write_outputs(outputs: dict, folder: str, shared: DataFrame | None = None) -> dict:
    """Write each named output to ``<folder>/<name>``; return the paths.

    ``shared`` is the intermediate the outputs derive from; it is kept
    (memory, then disk) while they are written so it is computed once, and
    recomputed from its lineage if an executor holding it is lost.
    """
    if shared is not None:
        shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {}
        for name, df in outputs.items():
            paths[name] = f"{folder}/{name}"
            df.write.mode("overwrite").parquet(paths[name])
        return paths
    finally:
        if shared is not None:
            shared.unpersist()


class RunLog:
    """A table that later runs add to, one folder for each run at ``path``.

    A run counts once Spark has marked its folder as complete, so what a stopped run
    left behind is never read. One run may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def runs(self) -> list[str]:
        """Folders of the complete runs."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(f.getPath().getParent().toString() for f in found or [])

    def read(self, schema: StructType) -> DataFrame:
        runs = self.runs()
        return self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)

    def append(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the rows whose ``keys`` (null equals null) are not in the log yet, as a
        new run, and return the whole log."""
        known = self.read(rows.schema).select(F.struct(*keys).alias("_known"))
        new = rows.join(known, F.struct(*[rows[k] for k in keys]).eqNullSafe(known["_known"]), "left_anti") if self.runs() else rows
        new.write.parquet(f"{self.path}/run={uuid.uuid4().hex}")
        return self.read(rows.schema)


class UpsertTable:
    """A keyed table kept as numbered versions at ``path``."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        self.spark = spark
        self.path = path
        self.merge = merge

    def _version_path(self, n: int) -> str:
        return f"{self.path}/{VERSION_COL}={n}"

    def read(self, version: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        if version is not None:
            return self.spark.read.parquet(self._version_path(version)) \
                if path_exists(self.spark, self._version_path(version)) else None
        versions = self.spark.read.parquet(self.path)
        latest = versions.agg(F.max(VERSION_COL)).scalar()
        return versions.filter(F.col(VERSION_COL) == latest).drop(VERSION_COL)

    def apply(self, batch: DataFrame, n: int) -> None:
        """Merge ``batch`` into version ``n - 1`` and write version ``n``."""
        current = self.read(n - 1) if n > 0 else None
        if n > 0 and current is None:
            raise FileNotFoundError(f"version {n - 1} of {self.path} is missing; merging without it would lose its rows")
        self.merge(current, batch).write.mode("overwrite").parquet(self._version_path(n))
