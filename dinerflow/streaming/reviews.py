"""Review streams over landed batch files.

The input is a stream of landed review rows (the landing schema: counts and
score as landed, ``date`` and ``landed_at``), taken oldest file first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dinerflow.functions.epoch import epoch_to_date
from dinerflow.operators.merge import merge_into, read_keyed
from dinerflow.operators.reviews import clean_reviews, validate
from dinerflow.plans.review_jobs import _CLEAN_SQL, CLEAN_OUTPUT, merge_landed, read_upserted
from dinerflow.streaming.sources import default_state_partitions, run_until_caught_up


def clean_stream(landed: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Validate, cast and clean landed rows as they arrive and append them to
    the clean table partitioned by date.  Nothing is overwritten by date, so
    rows of earlier micro-batches stay; late rows are kept."""
    clean = clean_reviews(validate(landed)).select(*CLEAN_OUTPUT)
    run_until_caught_up(clean.writeStream.format("parquet").option("path", out_dir).partitionBy("date").outputMode("append"), checkpoint)


def _valid_rows(landed: DataFrame) -> DataFrame:
    return clean_reviews(validate(landed))


def daily_counts_stream(spark: SparkSession, landed: DataFrame, table: str, checkpoint: str) -> None:
    """Running review count and mean score per UTC event day.  The aggregate
    state lives in the query checkpoint; after every micro-batch the days it
    changed are merged into ``table`` (the newest batch wins per day)."""
    counts = (
        _valid_rows(landed)
        .groupBy(epoch_to_date("Time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("Score").alias("score_sum"))
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch more than once; keep it instead of re-running the aggregation.
        batch.persist()
        updates = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        merge_into(spark, table, updates, "event_date", ["batch_id"], name=f"s{batch_id:020d}")
        batch.unpersist()

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge_batch), checkpoint)


DAILY_COUNTS_SQL = _CLEAN_SQL + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS DATE) AS event_date,
       count(*) AS reviews, avg(Score) AS avg_score
FROM clean GROUP BY 1
"""


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "event_date", ["batch_id"]).select(
        "event_date", "reviews", (F.col("score_sum") / F.col("reviews")).alias("avg_score")
    )


def first_arrival_stream(landed: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Pass each review id on once, the first time it arrives (smallest
    ``landed_at``); null ids are dropped.  Seen ids live in the query's state
    store, so a restart never passes an id on twice."""
    columns = list(landed.columns)

    def first_arrival(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Defined here so that it travels to the Python workers by value.
        if state.exists:
            return
        frames = list(batches)
        frame = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        state.update((True,))
        # Most ids come once; sorting a single row takes longer than all the rest.
        yield (frame if len(frame) == 1 else frame.sort_values("landed_at", kind="mergesort").head(1))[columns]

    schema = landed.schema
    firsts = landed.where(F.col("Id").isNotNull()).groupBy("Id").applyInPandasWithState(
        first_arrival,
        outputStructType=schema,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    run_until_caught_up(
        firsts.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
        checkpoint,
        default_state_partitions(landed.sparkSession),
    )


FIRST_ARRIVAL_SQL = """
SELECT * FROM review_landing WHERE Id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY landed_at) = 1
"""


def upsert_stream(spark: SparkSession, landed: DataFrame, table: str, checkpoint: str) -> None:
    """Merge landed files, as they arrive, into the clean table keyed by
    review id (latest landed version wins; a rejected latest version removes
    the id).  A replayed micro-batch leaves the table unchanged."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        merge_landed(spark, batch, table, name=f"s{batch_id:020d}")
        batch.unpersist()

    run_until_caught_up(landed.writeStream.foreachBatch(merge_batch), checkpoint)


def read_upsert_table(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table)


def windowed_counts_stream(spark: SparkSession, landed: DataFrame, table: str, checkpoint: str, lateness: str = "3 days") -> None:
    """Reviews per event-time day with a lateness allowance: the watermark
    trails the latest event time seen by ``lateness``; rows older than the
    watermark are dropped and their day's state is released.  Updated days
    are merged into ``table`` after every micro-batch."""
    events = _valid_rows(landed).withColumn("event_time", F.timestamp_seconds("Time"))
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("Score").alias("score_sum"))
        .select(F.col("w.start").alias("window_start"), "reviews", "score_sum")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed = batch.withColumn("day", epoch_to_date(F.unix_seconds("window_start"))).drop("window_start")
        merge_into(spark, table, keyed.withColumn("batch_id", F.lit(batch_id).cast("long")), "day", ["batch_id"], name=f"s{batch_id:020d}")
        batch.unpersist()

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge_batch), checkpoint, default_state_partitions(spark))


def read_windowed_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "day", ["batch_id"]).select(
        F.col("day").alias("event_date"), "reviews", (F.col("score_sum") / F.col("reviews")).alias("avg_score")
    )
