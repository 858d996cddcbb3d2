"""Streaming sources for arriving files.

Both sources track processed files in the query checkpoint, so a restarted
query neither loses nor repeats a file, and both take files oldest first
(by modification time), optionally a few per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a stateful stream: the cluster's parallelism."""
    return spark.sparkContext.defaultParallelism


def record_stream(spark: SparkSession, folder: str, schema: T.StructType | str, max_files: int | None = None) -> DataFrame:
    """Parquet files of records landing under ``folder`` (any depth)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Whole text files landing under ``folder``: one row per file with
    ``file_path``, ``file_name``, ``received_at`` (modification time) and
    ``body``."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )


def run_until_caught_up(query_builder, checkpoint: str, state_partitions: int | None = None) -> None:
    """Start a query that processes everything available and stops, then wait
    for it; failures surface as exceptions.

    ``state_partitions`` sets the number of shuffle (and state store)
    partitions of a stateful query.  It is read when the query starts and
    recorded in the checkpoint on the first run, so it is set only around
    ``start()`` and the session setting is restored right after."""
    spark = SparkSession.active()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
