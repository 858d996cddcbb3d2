"""Restaurant streams: chunk files flattened as they arrive, first-seen
restaurants, and raw documents merged into an up-to-date clean snapshot.

Input streams carry one row per arriving file: ``file_name``, ``received_at``,
``body`` and an id (``chunk_id`` for chunk files, ``doc_id`` for documents).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dinerflow.operators.merge import merge_into, read_keyed
from dinerflow.operators.restaurants import CLEAN_COLUMNS, clean_listing_columns
from dinerflow.sources import chunks, keyed_json
from dinerflow.sources.chunks import FLAT_COLUMNS
from dinerflow.streaming.sources import default_state_partitions, run_until_caught_up

FLAT_SCHEMA = ", ".join(f"{c} string" for c in FLAT_COLUMNS)


def flatten_stream(files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Flatten chunk files as they arrive and append the flat listings
    (partitioned by chunk).  The file sink and the checkpoint together make
    each file's rows appear exactly once, also after a restart."""
    flat = chunks.flatten_chunks(files).select(*FLAT_COLUMNS)
    run_until_caught_up(flat.writeStream.format("parquet").option("path", out_dir).partitionBy("chunk").outputMode("append"), checkpoint)


# Order of listings in the stream: file received time, file id, then place in the file.
STREAM_ORDER = ["received_at", "chunk_id", "entry_pos", "restaurant_pos"]


def first_seen_stream(files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit each restaurant the first time it appears in the stream of chunk
    files (null ids dropped).  Seen ids live in the query's state store, which
    is checkpointed, so a restart never emits an id twice."""
    order, columns = list(STREAM_ORDER), list(FLAT_COLUMNS)

    def first_seen(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Defined here so that it travels to the Python workers by value.
        if state.exists:
            return
        frames = list(batches)
        frame = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        state.update((True,))
        # Most ids come once; sorting a single row takes longer than all the rest.
        yield (frame if len(frame) == 1 else frame.sort_values(order, kind="mergesort").head(1))[columns]

    flat = chunks.flatten_chunks(files, keep=("chunk_id", "received_at")).where(F.col("restaurant_id").isNotNull())
    firsts = flat.groupBy("restaurant_id").applyInPandasWithState(
        first_seen,
        outputStructType=FLAT_SCHEMA,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    run_until_caught_up(
        firsts.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
        checkpoint,
        default_state_partitions(files.sparkSession),
    )


# Order of listings when documents carry the same restaurant: latest received
# document, then larger document id, then later position in the document.
DOCUMENT_ORDER = ["received_at", "doc_id", "pos", "restaurant_pos"]


def snapshot_stream(spark: SparkSession, docs: DataFrame, table: str, rejected_dir: str, checkpoint: str) -> None:
    """Merge raw keyed documents, as they arrive, into the clean snapshot at
    ``table``: the latest received listing of each restaurant wins.  Rejected
    documents are reported under ``rejected_dir``, one folder per batch.  Each micro-batch is merged
    by restaurant id; a replayed batch changes nothing."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # One folder per micro-batch, replaced when the batch is replayed.
        keyed_json.rejected_documents(batch).select("doc_id", "file_name", "received_at", "status").write.mode(
            "overwrite"
        ).parquet(f"{rejected_dir}/batch={batch_id}")
        entries = keyed_json.split_documents(batch, keep=("doc_id", "received_at"))
        flat = chunks.flatten_entries(entries, keep=("doc_id", "received_at", "pos"))
        cleaned = clean_listing_columns(flat, extra=DOCUMENT_ORDER).where(F.col("restaurant_id").isNotNull())
        merge_into(spark, table, cleaned, "restaurant_id", DOCUMENT_ORDER, name=f"s{batch_id:020d}")
        batch.unpersist()

    run_until_caught_up(docs.writeStream.foreachBatch(merge_batch), checkpoint)


def read_stream_snapshot(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "restaurant_id", DOCUMENT_ORDER).select(*CLEAN_COLUMNS, "received_at")
