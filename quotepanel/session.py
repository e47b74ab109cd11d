"""Session settings the jobs rely on: the shared work folder and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every
    executor and a restarted driver see the same files.  Whoever starts the
    session names the folder; a machine-local one would not survive the loss
    of that machine, so there is no fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for job ``name`` under the checkpoint root.

    With ``fresh`` each call gets its own sub-folder, so two runs never write
    over each other's files.
    """
    base = os.path.join(checkpoint_root(spark), "quotepanel", name)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several later steps, so it is
    computed once and a lost executor does not force a recomputation from
    the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the work folder of ``name`` and read it back.

    Like a checkpoint it cuts the lineage, and later reads scan only the
    columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The last, by name, of the folders below ``path`` whose writing was completed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hpath):
        return None
    names = sorted((entry.getPath().getName() for entry in files.listStatus(hpath)), reverse=True)
    done = (os.path.join(path, name) for name in names)
    return next((p for p in done if path_exists(spark, os.path.join(p, "_SUCCESS"))), None)
