"""Session settings the jobs expect, and the shared folder for job output."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC so epoch-ms <-> timestamp conversions never
# depend on the host zone, and adaptive execution so joins of small carry or
# summary tables turn into broadcasts only after their real size is known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "seqflow", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (else the
    session's warehouse folder).

    Jobs that write tables, checkpoints or stream state put them under this
    folder, so that any executor and a restarted driver can reach them.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # SparkContext appends a per-application subfolder; use its parent.
        return os.path.dirname(sc_dir.rstrip("/"))
    # No checkpoint folder named: fall back to the session's table warehouse,
    # the location the cluster configures for managed tables.
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/seqflow"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let jobs cut lineage with ``checkpoint()`` in the folder that the cluster
    names; only if it names none, in one under :func:`shared_dir`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def materialize(df):
    """Write an intermediate that several branches of a job read to the
    shared checkpoint folder and read it back, cutting its lineage: each
    branch then reads the written rows instead of recomputing them, and a
    lost executor costs a re-read, not a re-run. Without a checkpoint folder
    the DataFrame is returned as it is."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Write a large intermediate to the shared folder and read it back.

    Like :func:`materialize`, but for rows that grow with the corpus: they are written
    as compressed columns, and the shuffle files that led to them are removed at once,
    so a job of several steps needs the disk of its largest step, not of all together."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/intermediates/{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
