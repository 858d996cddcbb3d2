"""Session-level helpers: table loading and the shared working folder.

Jobs that write (snapshots, landing folders, stream checkpoints) need a folder
that every executor can reach.  That folder is the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  On a
cluster it must be set by whoever owns the session; in local mode, where the
machine is the whole cluster, a private temporary folder is created when none
is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``).
    When neither is set and the session runs in local mode, a fresh temporary
    folder is registered; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="dinerflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/dinerflow/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared
    checkpoint directory and return it read back.

    Used where an intermediate result feeds several branches or iterations:
    it is computed once (``DataFrame.checkpoint`` would compute it twice),
    the lineage is cut, and a lost executor never forces a recomputation
    from the original input.  Zstandard keeps hashes and digests small on disk."""
    path = job_dir(df.sparkSession, f"_intermediate/{label}")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute ``df`` over the cluster's default parallelism when it
    has fewer partitions than that, before CPU-heavy per-row work (parsing,
    tokenising).  Large inputs already have more partitions than cores and are
    left alone, so this costs a shuffle only where it buys parallelism."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def hadoop_fs(spark: SparkSession, path: str):
    """Return (FileSystem, Path) for ``path`` through the JVM Hadoop API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
