"""Product days with unusually many reviews, reported while the reviews arrive.

A review counts once, however often it lands: the ids of each product day that were
seen are kept in the query's checkpointed state.  What a micro-batch adds to the daily
counts is written under the batch's number, so a batch that runs again after a stop
replaces its own files, and counts are never added twice:

    counts/batch=N     new reviews per product day
    bursts/batch=N     the product days above the threshold after batch N
    reported/batch=N   those that crossed it for the first time in batch N
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.functions.epoch import epoch_to_date
from dinerflow.operators.reviews import clean_reviews, validate
from dinerflow.session import hadoop_fs, path_exists
from dinerflow.streaming.sources import default_state_partitions, run_until_caught_up

COUNTS = "ProductId string, day date, reviews long, batch int"
BURSTS = "ProductId string, day date, reviews long, other_days long, usual_reviews double"


def find_bursts(counts: DataFrame, min_reviews: int = 5, factor: float = 3) -> DataFrame:
    """Product days (``ProductId, day, reviews``) with at least ``min_reviews`` reviews and
    ``factor`` times the mean of the product's other days, of which there must be one."""
    whole = counts.groupBy("ProductId").agg(F.sum("reviews").alias("all_reviews"), F.count(F.lit(1)).alias("days"))
    others = counts.join(whole, "ProductId").where("days > 1").withColumn("other_days", F.col("days") - 1)
    usual = others.withColumn("usual_reviews", (F.col("all_reviews") - F.col("reviews")) / F.col("other_days"))
    # Compared in whole numbers, so that a day of exactly factor times the mean counts.
    above = F.col("reviews") * F.col("other_days") >= factor * (F.col("all_reviews") - F.col("reviews"))
    return usual.where((F.col("reviews") >= min_reviews) & above).select("ProductId", "day", "reviews", "other_days", "usual_reviews")


def bursts_stream(spark: SparkSession, landed: list[DataFrame], area: str, checkpoint: str, min_reviews: int = 5, factor: float = 3) -> None:
    """Follow streams of landed reviews, whose columns and types may differ, until all
    that has arrived is counted; results are below ``area``."""
    valid = [clean_reviews(validate(s)).select("Id", "ProductId", epoch_to_date("Time").alias("day")) for s in landed]
    counted = reduce(DataFrame.unionByName, valid).where("ProductId is not null and day is not null and Id is not null")

    def update(batch: DataFrame, number: int) -> None:
        batch.groupBy("ProductId", "day").agg(F.count(F.lit(1)).alias("reviews")).write.mode("overwrite").parquet(f"{area}/counts/batch={number}")
        deltas = spark.read.schema(COUNTS).parquet(f"{area}/counts").where(F.col("batch") <= number)
        counts = deltas.groupBy("ProductId", "day").agg(F.sum("reviews").alias("reviews"))
        find_bursts(counts, min_reviews, factor).write.mode("overwrite").parquet(f"{area}/bursts/batch={number}")
        crossed = spark.read.schema(BURSTS).parquet(f"{area}/bursts/batch={number}")
        if path_exists(spark, f"{area}/reported"):
            earlier = spark.read.schema(BURSTS + ", batch int").parquet(f"{area}/reported").where(F.col("batch") < number)
            crossed = crossed.join(earlier.select("ProductId", "day"), ["ProductId", "day"], "left_anti")
        crossed.write.mode("overwrite").parquet(f"{area}/reported/batch={number}")

    stream = counted.dropDuplicates(["ProductId", "day", "Id"]).writeStream.foreachBatch(update)
    run_until_caught_up(stream, checkpoint, default_state_partitions(spark))


def read_bursts(spark: SparkSession, area: str) -> DataFrame:
    """The product days above the threshold after the last finished micro-batch."""
    store, _ = hadoop_fs(spark, area)
    done = store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{area}/reported/batch=*/_SUCCESS")) or []
    last = max((int(status.getPath().getParent().getName().split("=")[1]) for status in done), default=None)
    if last is None:
        return spark.createDataFrame([], BURSTS)
    return spark.read.schema(BURSTS).parquet(f"{area}/bursts/batch={last}")
