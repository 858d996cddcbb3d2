"""Bring the clean reviews up to date with the operational source, in one run.

A run lands every outstanding window, moves the cursor, and cleans the landed folders
that the clean table doesn't reflect yet.  A log tells which version of each folder has
been cleaned.  So a run that was stopped anywhere is completed by the next one, and a
run without news changes nothing:

    cursor/   where the next window starts, written after the windows' data
    landing/  date=YYYY-MM-DD, one folder per window that has reviews
    clean/    date=YYYY-MM-DD, the clean table
    log/      per cleaned folder: date, version, status, rows in and out, error
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.reviews import clean_reviews, validate
from dinerflow.plans.ingest import CursorStore, catch_up, window_rows
from dinerflow.plans.landing_areas import landed_folders, transform_folders
from dinerflow.session import job_dir, path_exists, read_table
from dinerflow.sinks.files import read_written

LOG = "date date, version long, status string, rows_in long, rows_out long, error string"


def clean_pending(spark: SparkSession, area: str) -> DataFrame:
    """Clean the landed folders whose present version hasn't been cleaned, and log it;
    returns the new rows of the log."""
    known = spark.read.schema(LOG).parquet(f"{area}/log") if path_exists(spark, f"{area}/log") else spark.createDataFrame([], LOG)
    cleaned = {(str(r.date), r.version) for r in known.where("status = 'written'").collect()}  # one row per folder
    pending = [f for f in landed_folders(spark, [f"{area}/landing"]) if (f.date, f.version) not in cleaned]
    if not pending:
        return known.limit(0)
    report = f"{area}/folders/{uuid.uuid4().hex}"
    clean = transform_folders(spark, pending, f"{area}/clean", report)
    versions = spark.createDataFrame([(f.date, f.version) for f in pending], "date string, version long").withColumn("date", F.col("date").cast("date"))
    fit = [f.folder for f in pending if not f.error]
    none = spark.createDataFrame([], "date date")
    landed = spark.read.option("basePath", f"{area}/landing").parquet(*fit).select("date") if fit else none
    rows_in = landed.groupBy("date").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = (none if clean is None else clean.select("date")).groupBy("date").agg(F.count(F.lit(1)).alias("rows_out"))
    outcome = spark.read.parquet(report).join(versions, "date").join(rows_in, "date", "left").join(rows_out, "date", "left").fillna(0, ["rows_in", "rows_out"])
    missing = F.concat(F.lit("no column "), F.col("missing_column"))
    entries = outcome.select("date", "version", "status", "rows_in", F.when(F.col("status") == "written", F.col("rows_out")).otherwise(0).alias("rows_out"), F.coalesce("error", missing).alias("error"))
    entries.write.mode("append").parquet(f"{area}/log")
    return entries


def sync_reviews(spark: SparkSession, source: DataFrame, area: str, cursors: DataFrame | None = None) -> DataFrame:
    """Land and clean all reviews of ``source`` that ``area`` doesn't have yet; returns the
    clean table.  ``cursors`` gives the first run its starting point."""
    store = CursorStore(spark, f"{area}/cursor")
    if cursors is not None and store.read().isEmpty():
        store.seed(cursors)
    catch_up(spark, source, store, f"{area}/landing")
    clean_pending(spark, area)
    clean = clean_reviews(validate(window_rows(source, 0)))
    columns = [c for c in clean.columns if c not in ("score_normalized", "date")] + ["score_normalized", "date"]
    if not path_exists(spark, f"{area}/clean"):
        return clean.select(*columns).limit(0)
    return read_written(spark, f"{area}/clean", clean).select(*columns)


def reviews_end_to_end(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all outstanding reviews of 2012 and publish them as clean partitions."""
    area = out_dir or job_dir(spark, "reviews_end_to_end")
    return sync_reviews(spark, read_table(spark, base_dir, "review_source"), area, read_table(spark, base_dir, "ingest_cursor"))


REVIEWS_END_TO_END_SQL = """
WITH earliest AS (SELECT min(Time) AS t FROM review_source WHERE Time >= 1325376000 AND Time < 1356998400),
cursor AS (SELECT coalesce((SELECT TRY_CAST(trim(value) AS BIGINT) FROM ingest_cursor WHERE source = 'reviews'), (SELECT t FROM earliest)) AS s)
SELECT Id, ProductId, UserId, coalesce(ProfileName, 'Unknown') AS ProfileName,
       coalesce(HelpfulnessNumerator, 0) AS HelpfulnessNumerator, coalesce(HelpfulnessDenominator, 0) AS HelpfulnessDenominator,
       Score, Time, coalesce(trim(Summary, ' '), 'No summary provided') AS Summary, coalesce(trim(Text, ' '), 'No text provided') AS Text,
       round((Score - 1) / 4, 3) AS score_normalized,
       CAST(DATE '1970-01-01' + CAST(floor((s + floor((Time - s) / 86400) * 86400) / 86400) AS INTEGER) AS DATE) AS date
FROM review_source, cursor
WHERE Time >= s AND Time >= 1325376000 AND Time < 1356998400 AND Score BETWEEN 1 AND 5
"""
