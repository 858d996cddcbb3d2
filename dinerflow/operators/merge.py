"""Keyed tables over plain Parquet, merged on read: the winning version per key.

A keyed table is a folder of *deltas*.  Merging a batch writes the batch's
winning row per key as a new delta (``<table>/delta/batch=<name>/``), so a
merge costs the size of the batch, not of the table.  Readers take the winner
per key across the live deltas.  Delta files come out of a shuffle on the key
and are sorted by it, so a reader looking for a few keys skips most row
groups.

Every ``compact_every`` merges the live deltas are folded into one new delta
and the folded names are recorded in ``<table>/_compactions/``; readers skip
folded deltas.  Nothing is deleted: superseded deltas stay on storage until a
retention job outside this library removes them.

Winners are chosen with ``max(struct(order..., payload...))`` per key (``min``
for first-seen tables): an aggregate that Spark combines map-side, so a key
holding a large share of the rows costs one partial row per task, not a sort
of the whole group.  A merge is idempotent: merging the same rows again, or
replaying a stream micro-batch under the same delta name, yields the same
winners.  Tables may keep versions that readers must not show (for example a
version that cleaning rejects) so that an older version cannot come back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.session import hadoop_fs

DELTA = "delta"
COMPACTIONS = "_compactions"


def latest_per_key(df: DataFrame, key: str, order: list[str], earliest: bool = False) -> DataFrame:
    """One row per non-null ``key``: the row that is largest in ``order``
    (smallest with ``earliest``).  Column order of ``df`` is kept."""
    payload = [c for c in df.columns if c != key and c not in order]
    agg = F.min if earliest else F.max
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]).alias("_w")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agg(packed).alias("_w"))
        .select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in df.columns])
    )


def changed_columns(before, after, columns: list[str]):
    """Names of ``columns`` whose values differ between two structs (null-safe)."""
    diffs = F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in columns])
    return F.filter(diffs, lambda x: x.isNotNull())


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of two snapshots keyed by ``key`` (one row per non-null key each)
    that were added, removed or changed in ``columns``: ``key``, ``change``,
    ``changed_columns``, ``before`` and ``after``.  One full outer join, so
    both sides shuffle once on the key."""
    def pack(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(name))

    both = pack(old, "before").join(pack(new, "after"), key, "full")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    diff = F.when(F.col("before").isNull() | F.col("after").isNull(), F.array().cast("array<string>")).otherwise(
        changed_columns(F.col("before"), F.col("after"), columns)
    )
    return both.select(key, change.alias("change"), diff.alias("changed_columns"), "before", "after").where(
        (F.col("change") != "changed") | (F.size("changed_columns") > 0)
    )


def _names(spark: SparkSession, pattern: str) -> list[str]:
    fs, _ = hadoop_fs(spark, pattern)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(st.getPath().getParent().getName().split("=", 1)[1] for st in (fs.globStatus(Path(pattern)) or []))


def live_deltas(spark: SparkSession, table: str) -> list[str]:
    """Committed deltas not folded by a compaction (metadata only)."""
    written = _names(spark, f"{table}/{DELTA}/batch=*/_SUCCESS")
    manifests = _names(spark, f"{table}/{COMPACTIONS}/name=*/_SUCCESS")
    folded: set[str] = set()
    if manifests:
        paths = [f"{table}/{COMPACTIONS}/name={m}" for m in manifests]
        folded = {r[0] for r in spark.read.parquet(*paths).select("folded").collect()}
    return [d for d in written if d not in folded]


def _write_delta(df: DataFrame, table: str, name: str, key: str) -> None:
    df.sortWithinPartitions(key).write.mode("overwrite").parquet(f"{table}/{DELTA}/batch={name}")


def read_keyed(spark: SparkSession, table: str, key: str, order: list[str], earliest: bool = False) -> DataFrame:
    """The winning row per key across the live deltas."""
    live = live_deltas(spark, table)
    if not live:
        raise FileNotFoundError(f"keyed table {table} has no data")
    rows = (
        spark.read.option("basePath", f"{table}/{DELTA}")
        .parquet(*[f"{table}/{DELTA}/batch={d}" for d in live])
        .drop("batch")
    )
    return latest_per_key(rows, key, order, earliest)


def compact(spark: SparkSession, table: str, key: str, order: list[str], earliest: bool = False) -> None:
    """Fold the live deltas into one delta and record what was folded."""
    live = live_deltas(spark, table)
    if len(live) < 2:
        return
    name = f"c{time.time_ns():020d}"
    _write_delta(read_keyed(spark, table, key, order, earliest), table, name, key)
    # The folded list is as long as the number of deltas, never the data.
    manifest = spark.createDataFrame([(d,) for d in live], "folded string")
    manifest.coalesce(1).write.parquet(f"{table}/{COMPACTIONS}/name={name}")


def merge_into(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str,
    order: list[str],
    earliest: bool = False,
    name: str | None = None,
    compact_every: int = 16,
) -> None:
    """Merge ``batch`` into the keyed table at ``table`` (created when absent).

    ``earliest=False`` keeps the latest version of each key (upsert);
    ``earliest=True`` keeps the first one ever seen.  ``name`` names the delta;
    a stream passes its micro-batch id, so a replayed batch overwrites its own
    delta instead of adding one.
    """
    delta = name or f"m{time.time_ns():020d}"
    _write_delta(latest_per_key(batch, key, order, earliest), table, delta, key)
    if compact_every and len(live_deltas(spark, table)) > compact_every:
        compact(spark, table, key, order, earliest)
