"""A full-text index over reviews, ranked by BM25.

The index is a Parquet table with a row per word and review.  It is cut into folders by a
hash of the word, and sorted by word and falling weight inside, so a search lists one
folder and reads the row groups that hold its word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.session import job_dir, materialize, read_table

#: Folders of an index.
FOLDERS = 64
#: BM25's saturation of repeated words, and how much a review's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(*texts: str) -> Column:
    """The lower-cased runs of letters, marks and digits in text columns, repeats included.
    Line breaks written as ``<br />`` are spaces, nulls are empty."""
    plain = F.regexp_replace(F.lower(F.concat_ws(" ", *texts)), "<br />", " ")
    return F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_search_index(reviews: DataFrame, path: str) -> None:
    """Index the words of ``Summary`` and ``Text`` by ``Id``, which must be unique.

    Every word counts, however frequent.  The postings of a frequent word are spread by
    their ids while they are counted, and by their weights when they are written, so no
    task holds all of them.  Reviews without words have no rows."""
    found = reviews.select("Id", words("Summary", "Text").alias("words")).select("Id", F.size("words").alias("len"), F.explode("words").alias("word"))
    postings = materialize(found.groupBy("word", "Id", "len").agg(F.count("*").alias("tf")), "postings")
    n, total = postings.agg(F.count_distinct("Id"), F.sum("tf")).first()
    frequency = materialize(postings.groupBy("word").agg(F.count("*").alias("df")), "word_frequencies")
    rarity = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("len") / F.lit((total or 0) / max(1, n))
    weighted = postings.join(frequency, "word").select("word", "Id", "tf", (rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + length)).alias("weight"))
    order = ["folder", "word", F.desc("weight"), "Id"]
    placed = weighted.withColumn("folder", _folder(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.write.partitionBy("folder").parquet(path, compression="zstd")


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an index: ``word, Id, tf, weight``."""
    return spark.read.schema("word string, Id long, tf long, weight double, folder int").parquet(path).select("word", "Id", "tf", "weight", "folder")


def search(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Reviews that hold any word of ``query``: ``Id, weight``, the most relevant first."""
    wanted = spark.range(1).select(F.lit(query).alias("query")).select(F.array_distinct(words("query")).alias("words"))
    terms = wanted.select(F.explode("words").alias("word")).select("word", _folder(F.col("word")).alias("folder")).collect()
    hits = read_search_index(spark, path).where(F.col("folder").isin([t.folder for t in terms]) & F.col("word").isin([t.word for t in terms]))
    return hits.groupBy("Id").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "Id")


def review_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index all reviews and return the index."""
    path = job_dir(spark, "review_search_index")
    write_search_index(read_table(spark, base_dir, "review_source"), path)
    return read_search_index(spark, path).drop("folder")


REVIEW_SEARCH_INDEX_SQL = r"""
WITH found AS (
  SELECT Id, regexp_extract_all(replace(lower(concat_ws(' ', Summary, Text)), '<br />', ' '), '[\p{L}\p{M}\p{N}]+') AS words FROM review_source),
sizes AS (SELECT count(*) AS n, avg(len(words)) AS avg_len FROM found WHERE len(words) > 0),
postings AS (SELECT word, Id, len, count(*) AS tf FROM (SELECT Id, len(words) AS len, unnest(words) AS word FROM found) GROUP BY ALL),
frequencies AS (SELECT word, count(*) AS df FROM postings GROUP BY word)
SELECT word, Id, tf, ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / avg_len) AS weight
FROM postings JOIN frequencies USING (word), sizes
"""
