"""Parquet and JSON file sinks that are safe to rerun.

* :func:`overwrite_snapshot`  replaces a whole folder.
* :func:`overwrite_partitions` replaces only the partitions present in the data
  (dynamic partition overwrite); partitions listed in ``emptied`` are replaced
  by an empty file as well, so a partition whose rows all disappeared does not
  keep stale data.
* :func:`write_chunk_files` writes each chunk as ``<doc>/chunk_<n>.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.session import path_exists
from dinerflow.sinks.named_text import write_named_text


def overwrite_snapshot(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Replace the folder ``path`` with ``df`` as Parquet."""
    w = df.write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *by: str, emptied=()) -> None:
    """Replace the ``by`` partitions that ``df`` holds, leaving the others.

    Rows are clustered by the partition column with a *rebalance*, so each
    partition is written by few tasks (few files) while adaptive execution
    splits a partition holding a large share of the rows over several tasks.
    ``emptied`` lists values of a single partition column that must be replaced
    even though ``df`` has no rows for them.

    Replacing puts the partitions in place one by one.  In a new folder there is nothing
    to replace, so there a task's folders are moved whole, which is much quicker where
    there are very many partitions.
    """
    writer = df.hint("rebalance", *by).write.partitionBy(*by)
    if path_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("append").parquet(path)
    if emptied:
        empty = df.drop(*by).limit(0)
        for value in emptied:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{by[0]}={value}")


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back what was written from ``like``, with its schema, so that a
    partitioned output without rows (no data files) reads as empty."""
    return spark.read.schema(like.schema).parquet(path)


def append_partitions(df: DataFrame, path: str, by: str) -> None:
    df.write.mode("append").partitionBy(by).parquet(path)


def write_chunk_files(bodies: DataFrame, out_dir: str, folders=("doc_id",)) -> None:
    """Write chunk bodies (``chunk``, ``body``) as ``<out_dir>/<folder>=<value>/chunk_<n>.json``,
    with one level of folders per column of ``folders``.  The tasks that hold the
    bodies name and write the files themselves."""
    parts = [p for f in folders for p in (F.lit(f"{f}="), F.col(f).cast("string"), F.lit("/"))]
    path = F.concat(*parts, F.lit("chunk_"), F.col("chunk").cast("string"), F.lit(".json"))
    write_named_text(bodies.select(path.alias("path"), "body"), out_dir)
