"""Export a table as numbered pages of equal size, each of which can be read alone.

Rows are put in key order once and numbered through the row counts of the key ranges,
so that pages are equally full however the keys are spread:

    exports/                        a row per finished export; the newest one counts
    versions/<name>/pages/page=<n>  the rows of a page, in key order, in one file
    versions/<name>/index           per page: first key, last key and rows

A new export replaces the one before by its row in ``exports``, written last.  So a
stopped export changes nothing, and readers never see a mixture of two.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dinerflow.operators.reviews import SOURCE_COLUMNS
from dinerflow.session import job_dir, materialize, path_exists, read_table

PAGE_SIZE = 10_000
EXPORTS = "version string, schema string, exported_at timestamp"
#: Spark's ids of rows hold the partition's number above this many bits, and below them
#: the row's place in its partition.
_PLACE_BITS = 33


def number_rows(df: DataFrame, key: str, name: str = "row") -> DataFrame:
    """Add the place of each row in the order of ``key`` (unique), counted from 0.

    The table is cut into key ranges of about equal row counts and sorted within these;
    only one count per range is added up in a single task."""
    ordered = df.repartitionByRange(key).sortWithinPartitions(key).withColumn(name, F.monotonically_increasing_id())
    ordered = materialize(ordered, "ordered_rows").withColumn("range", F.shiftright(name, _PLACE_BITS))
    counts = ordered.groupBy("range").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("range")) - F.col("rows")
    starts = counts.select("range", (before - F.shiftleft("range", _PLACE_BITS)).alias("shift"))
    return ordered.join(F.broadcast(starts), "range").withColumn(name, F.col(name) + F.col("shift")).drop("range", "shift")


def export_pages(df: DataFrame, area: str, key: str = "Id", size: int = PAGE_SIZE) -> None:
    """Replace the export in ``area`` by pages of ``size`` rows of ``df``, numbered from 1
    in the order of ``key``, which is unique and never null.  An empty table has no page."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    paged = number_rows(df, key).withColumn("page", F.floor(F.col("row") / size) + 1).drop("row")
    pages = paged.repartition("page").sortWithinPartitions("page", key)
    pages.write.partitionBy("page").parquet(f"{area}/versions/{version}/pages")
    index = paged.groupBy("page").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count("*").alias("rows"))
    index.write.parquet(f"{area}/versions/{version}/index")
    done = spark.createDataFrame([(version, df.schema.json())], "version string, schema string")
    done.withColumn("exported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{area}/exports")


def _latest(spark: SparkSession, area: str) -> tuple[str, StructType]:
    """Folder and row schema of the newest finished export."""
    if not path_exists(spark, f"{area}/exports"):
        raise FileNotFoundError(f"no finished export in {area}")
    newest = spark.read.schema(EXPORTS).parquet(f"{area}/exports").agg(F.max_by(F.struct("version", "schema"), "exported_at").alias("export")).first().export
    return f"{area}/versions/{newest.version}", StructType.fromJson(json.loads(newest.schema))


def read_pages(spark: SparkSession, area: str) -> DataFrame:
    """All pages of the newest export: ``page`` and the table's columns."""
    folder, schema = _latest(spark, area)
    return spark.read.schema(StructType([*schema, StructField("page", LongType())])).parquet(f"{folder}/pages").select("page", *schema.names)


def read_page(spark: SparkSession, area: str, page: int) -> DataFrame:
    """One page of the newest export, in key order.  No other page is opened or listed;
    a page beyond the last one is empty."""
    folder, schema = _latest(spark, area)
    path = f"{folder}/pages/page={page}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def page_index(spark: SparkSession, area: str) -> DataFrame:
    """Per page of the newest export: ``page, first_key, last_key, rows``."""
    return spark.read.parquet(f"{_latest(spark, area)[0]}/index")


def reviews_export_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """Export the whole review source as pages in the order of review ids."""
    area = out_dir or job_dir(spark, "reviews_export_pages")
    export_pages(read_table(spark, base_dir, "review_source").select(*SOURCE_COLUMNS), area, "Id", size)
    return read_pages(spark, area)


REVIEWS_EXPORT_PAGES_SQL = """
SELECT (row_number() OVER (ORDER BY Id) - 1) // 10000 + 1 AS page, Id, ProductId, UserId, ProfileName,
       HelpfulnessNumerator, HelpfulnessDenominator, Score, Time, Summary, Text
FROM review_source
"""
