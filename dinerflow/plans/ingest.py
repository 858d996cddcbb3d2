"""Incremental extraction of reviews by event time, driven by a stored cursor.

The cursor is the epoch second where the next extraction window starts.  It is
kept in a small state table (``source, value, updated_at``) beside the landing
folder; a stored value that is not a whole number is treated as absent, and
the start falls back to the earliest review of 2012.

Windows are 86,400 seconds long and aligned to the cursor, not to midnight; a
window lands under the UTC date of its start, in a ``date=YYYY-MM-DD`` folder
that a rerun replaces.  Data is written first and the cursor second, so a crash
in between repeats the same window with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dinerflow.functions.epoch import (
    DAY_SECONDS,
    YEAR_2012_END,
    YEAR_2012_START,
    epoch_to_date,
    in_year_2012,
    window_start,
)
from dinerflow.functions.text import UNICODE_SPACE, trim_class
from dinerflow.operators.reviews import SOURCE_COLUMNS
from dinerflow.session import hadoop_fs, job_dir, path_exists, read_table
from dinerflow.sinks.files import overwrite_partitions

REVIEWS_CURSOR = "reviews"
LANDED_COLUMNS = SOURCE_COLUMNS + ["date"]


def cursor_text_valid(value) -> Column:
    """A stored cursor is usable when, trimmed of white space, it is a
    non-empty run of ASCII digits."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(trim_class(v, UNICODE_SPACE).rlike("^[0-9]+$"), F.lit(False))


def earliest_2012(source: DataFrame) -> int | None:
    """Smallest review time within 2012 UTC (one scalar; the range filter
    reaches the scan)."""
    return source.where(in_year_2012("Time")).agg(F.min("Time")).first()[0]


def resolve_cursors(cursors: DataFrame, source: DataFrame) -> DataFrame:
    """Per stored cursor: the stored text, whether it is usable, and the
    resolved start (the stored number, else the earliest 2012 review)."""
    fallback = earliest_2012(source)
    valid = cursor_text_valid("value")
    stored = trim_class(F.col("value"), UNICODE_SPACE).try_cast("long")
    return cursors.select(
        "source",
        F.col("value").alias("stored"),
        valid.alias("valid"),
        F.when(valid, stored).otherwise(F.lit(fallback).cast("long")).alias("start"),
    )


# DuckDB spelling of the resolved 'reviews' cursor s, shared by the statements below.
_CURSOR_SQL = """
WITH earliest AS (SELECT min(Time) AS t FROM review_source WHERE Time >= 1325376000 AND Time < 1356998400),
stored AS (
  SELECT regexp_replace(value, '^[\\t\\n\\x0b\\f\\r\\x1c-\\x1f\\x85\\p{Z}]+|[\\t\\n\\x0b\\f\\r\\x1c-\\x1f\\x85\\p{Z}]+$', '', 'g') AS v, source, value
  FROM ingest_cursor),
resolved AS (
  SELECT source, value AS stored, coalesce(regexp_matches(v, '^[0-9]+$'), false) AS valid,
         CASE WHEN coalesce(regexp_matches(v, '^[0-9]+$'), false) THEN TRY_CAST(v AS BIGINT) ELSE (SELECT t FROM earliest) END AS start
  FROM stored),
cursor AS (SELECT coalesce((SELECT start FROM resolved WHERE source = 'reviews'), (SELECT t FROM earliest)) AS s)
"""


def ingest_cursor_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve the start position of every stored ingest cursor."""
    return resolve_cursors(read_table(spark, base_dir, "ingest_cursor"), read_table(spark, base_dir, "review_source"))


INGEST_CURSOR_RESOLVE_SQL = _CURSOR_SQL + "SELECT source, stored, valid, start FROM resolved"


def cursor_start(cursors: DataFrame, source: DataFrame, name: str = REVIEWS_CURSOR) -> int | None:
    """The resolved start of one cursor (absent cursor: earliest 2012 review)."""
    row = resolve_cursors(cursors.where(F.col("source") == name), source).first()
    if row is not None and row["start"] is not None:
        return int(row["start"])
    return earliest_2012(source)


class CursorStore:
    """The cursor state table at ``path``: one row per source, kept as
    numbered versions (``v=00000001``, ...).  A write adds the next version
    and readers take the newest committed one, so a crash never leaves a
    half-written state and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[str]:
        fs, _ = hadoop_fs(self.spark, self.path)
        Path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found = fs.globStatus(Path(f"{self.path}/v=*/_SUCCESS")) or []
        return sorted(st.getPath().getParent().getName() for st in found)

    def read(self) -> DataFrame:
        versions = self._versions()
        if versions:
            return self.spark.read.parquet(f"{self.path}/{versions[-1]}")
        return self.spark.createDataFrame([], "source string, value string, updated_at timestamp_ntz")

    def _next(self) -> str:
        versions = self._versions()
        n = int(versions[-1].split("=", 1)[1]) + 1 if versions else 1
        return f"{self.path}/v={n:08d}"

    def seed(self, cursors: DataFrame) -> None:
        """Start the state from an existing cursor table."""
        cursors.select("source", "value", "updated_at").write.parquet(self._next())

    def write(self, name: str, value: int) -> None:
        """Replace the row of ``name`` (also an unusable one) with ``value``."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        new_row = self.spark.createDataFrame([(name, str(value), now)], "source string, value string, updated_at timestamp_ntz")
        rest = self.read().where(F.col("source") != name)
        rest.unionByName(new_row).write.parquet(self._next())


def window_rows(source: DataFrame, start: int) -> DataFrame:
    """Source rows of the window [start, start + 1 day) within 2012, with the
    window's date.  Both ranges are plain comparisons, pushed to the scan."""
    lo, hi = max(start, YEAR_2012_START), min(start + DAY_SECONDS, YEAR_2012_END)
    return source.where((F.col("Time") >= lo) & (F.col("Time") < hi)).select(
        *SOURCE_COLUMNS, epoch_to_date(F.lit(start)).alias("date")
    )


def ingest_one_window(spark: SparkSession, source: DataFrame, store: CursorStore, landing: str) -> tuple[bool, int | None]:
    """One scheduled run: resolve the cursor, land one window, advance the
    cursor.  Returns (landed, window start).  An empty window writes nothing
    and keeps the cursor."""
    start = cursor_start(store.read(), source)
    if start is None:
        return False, None
    rows = window_rows(source, start)
    if rows.isEmpty():
        return False, start
    overwrite_partitions(rows, landing, "date")
    store.write(REVIEWS_CURSOR, start + DAY_SECONDS)
    return True, start


def reviews_daily_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One ingest run from the stored cursor: the rows it lands, with their
    folder date."""
    out = out_dir or job_dir(spark, "reviews_daily_ingest")
    store = CursorStore(spark, f"{out}/cursor")
    store.seed(read_table(spark, base_dir, "ingest_cursor"))
    landed, _ = ingest_one_window(spark, read_table(spark, base_dir, "review_source"), store, f"{out}/landing")
    if not landed:
        return spark.createDataFrame([], read_table(spark, base_dir, "review_source").select(*SOURCE_COLUMNS).schema.add("date", "date"))
    return spark.read.parquet(f"{out}/landing").select(*LANDED_COLUMNS)


REVIEWS_DAILY_INGEST_SQL = _CURSOR_SQL + """
SELECT r.*, CAST(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER) AS DATE) AS date
FROM review_source r, cursor
WHERE Time >= s AND Time < s + 86400 AND Time >= 1325376000 AND Time < 1356998400
"""


def windowed(source: DataFrame, start: int) -> DataFrame:
    """Rows from ``start`` to the end of 2012 with their window start and the
    window's date."""
    rows = source.where((F.col("Time") >= max(start, YEAR_2012_START)) & (F.col("Time") < YEAR_2012_END))
    wstart = F.lit(start) + F.floor((F.col("Time") - F.lit(start)) / DAY_SECONDS).cast("long") * DAY_SECONDS
    return rows.withColumn("window_start", wstart).withColumn("date", epoch_to_date("window_start"))


def catch_up(spark: SparkSession, source: DataFrame, store: CursorStore, landing: str) -> int | None:
    """Land every remaining 2012 window from the stored cursor in one job,
    skipping empty windows; then move the cursor to the end of the last
    window that held rows.  Returns the new cursor (None if unchanged)."""
    start = cursor_start(store.read(), source)
    if start is None:
        return None
    rows = windowed(source, start)
    if rows.isEmpty():
        return None
    # The last non-empty window is observed while the rows are written.
    seen = Observation("catch_up")
    overwrite_partitions(rows.observe(seen, F.max("window_start").alias("last")).select(*LANDED_COLUMNS), landing, "date")
    last = seen.get.get("last")
    store.write(REVIEWS_CURSOR, int(last) + DAY_SECONDS)
    return int(last) + DAY_SECONDS


def reviews_catch_up_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every remaining 2012 review window from the stored cursor in one
    run; returns the landed rows with their folder date."""
    out = out_dir or job_dir(spark, "reviews_catch_up_ingest")
    store = CursorStore(spark, f"{out}/cursor")
    store.seed(read_table(spark, base_dir, "ingest_cursor"))
    source = read_table(spark, base_dir, "review_source")
    catch_up(spark, source, store, f"{out}/landing")
    schema = source.select(*SOURCE_COLUMNS).schema.add("date", "date")
    if not path_exists(spark, f"{out}/landing"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/landing").select(*LANDED_COLUMNS)


REVIEWS_CATCH_UP_INGEST_SQL = _CURSOR_SQL + """
SELECT r.*, CAST(DATE '1970-01-01' + CAST(floor((s + floor((Time - s) / 86400) * 86400) / 86400) AS INTEGER) AS DATE) AS date
FROM review_source r, cursor
WHERE Time >= s AND Time >= 1325376000 AND Time < 1356998400
"""


def ingest_empty_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily windows of 2012 from the stored cursor on that hold no review;
    each would stall an ingest that advances only after landing rows."""
    source = read_table(spark, base_dir, "review_source")
    start = cursor_start(read_table(spark, base_dir, "ingest_cursor"), source)
    if start is None or start >= YEAR_2012_END:
        return spark.createDataFrame([], "window_start bigint, window_date date")
    n = (YEAR_2012_END - start + DAY_SECONDS - 1) // DAY_SECONDS
    windows = spark.range(n).select((F.lit(start) + F.col("id") * DAY_SECONDS).alias("window_start"))
    busy = windowed(source, start).select("window_start").distinct()
    return windows.join(busy, "window_start", "left_anti").select(
        "window_start", epoch_to_date("window_start").alias("window_date")
    )


INGEST_EMPTY_WINDOWS_SQL = _CURSOR_SQL + """
SELECT w AS window_start, CAST(DATE '1970-01-01' + CAST(floor(w / 86400) AS INTEGER) AS DATE) AS window_date
FROM cursor, generate_series(s, 1356998399, 86400) g(w)
WHERE NOT EXISTS (SELECT 1 FROM review_source WHERE Time >= w AND Time < w + 86400
                  AND Time >= 1325376000 AND Time < 1356998400)
"""


def reviews_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """2012 source reviews below the stored cursor that were never landed:
    rows a cursor-driven ingest can no longer read, for a backfill."""
    source = read_table(spark, base_dir, "review_source")
    start = cursor_start(read_table(spark, base_dir, "ingest_cursor"), source)
    if start is None:
        return source.limit(0)
    below = source.where((F.col("Time") >= YEAR_2012_START) & (F.col("Time") < min(start, YEAR_2012_END)))
    landed = read_table(spark, base_dir, "review_landing").select("Id").where(F.col("Id").isNotNull())
    return below.join(landed, "Id", "left_anti").select(*SOURCE_COLUMNS)


REVIEWS_LATE_ARRIVALS_SQL = _CURSOR_SQL + """
SELECT r.* FROM review_source r, cursor
WHERE Time >= 1325376000 AND Time < least(s, 1356998400)
  AND Id NOT IN (SELECT Id FROM review_landing WHERE Id IS NOT NULL)
"""


def landing_backfill_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cursor-aligned daily windows a backfill must re-extract so that
    every late source review (2012, below the stored cursor, never landed)
    gets landed.

    A window lands as a whole under the date of its start and replaces that
    folder, so each row also gives how many 2012 source reviews the window
    holds (what the re-extraction writes) and how many of them are landed
    already.  One shuffle join of the source with the distinct landed ids
    (the distinct and the join share their partitioning on ``Id``), then a
    map-side combined count per window."""
    source = read_table(spark, base_dir, "review_source")
    start = cursor_start(read_table(spark, base_dir, "ingest_cursor"), source)
    schema = (
        "window_start bigint, window_end bigint, window_date date, "
        "window_reviews bigint, landed_reviews bigint, late_reviews bigint"
    )
    if start is None or start <= YEAR_2012_START:
        return spark.createDataFrame([], schema)
    below = source.where((F.col("Time") >= YEAR_2012_START) & (F.col("Time") < min(start, YEAR_2012_END)))
    landed = (
        read_table(spark, base_dir, "review_landing")
        .select("Id")
        .where(F.col("Id").isNotNull())
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    flagged = below.select("Id", window_start("Time", start).alias("window_start")).join(landed, "Id", "left")
    is_landed = F.coalesce(F.col("landed"), F.lit(False))
    counts = flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("window_reviews"),
        F.count(F.when(is_landed, 1)).alias("landed_reviews"),
        F.count(F.when(~is_landed, 1)).alias("late_reviews"),
    )
    return counts.where(F.col("late_reviews") > 0).select(
        "window_start",
        (F.col("window_start") + F.lit(DAY_SECONDS)).alias("window_end"),
        epoch_to_date("window_start").alias("window_date"),
        "window_reviews",
        "landed_reviews",
        "late_reviews",
    )


LANDING_BACKFILL_WINDOWS_SQL = _CURSOR_SQL + """
, below AS (
  SELECT s + CAST(floor((Time - s) / 86400) AS BIGINT) * 86400 AS w,
         coalesce(Id IN (SELECT Id FROM review_landing WHERE Id IS NOT NULL), false) AS landed
  FROM review_source, cursor
  WHERE Time >= 1325376000 AND Time < least(s, 1356998400))
SELECT w AS window_start, w + 86400 AS window_end,
       CAST(DATE '1970-01-01' + CAST(floor(w / 86400) AS INTEGER) AS DATE) AS window_date,
       count(*) AS window_reviews, count(*) FILTER (WHERE landed) AS landed_reviews,
       count(*) FILTER (WHERE NOT landed) AS late_reviews
FROM below GROUP BY w HAVING count(*) FILTER (WHERE NOT landed) > 0
"""
