"""Reports over the review source table.

"Valid" reviews are rows with Score from 1 to 5.  Days and months are UTC,
derived from epoch seconds without the session time zone.  Where a report's
result can be stated exactly in SQL, the DuckDB statement sits beside it
(``*_SQL``, over a view named ``review_source``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.functions.epoch import epoch_month, epoch_to_date
from dinerflow.functions.text import text_key, word_count
from dinerflow.operators.reviews import REVIEW_DEFAULTS, valid_score
from dinerflow.session import materialize, read_table

SOURCE = "review_source"

_DAY_SQL = "CAST(DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS DATE)"
_MONTH_SQL = f"CAST(date_trunc('month', {_DAY_SQL}) AS DATE)"


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SOURCE).where(valid_score())


def product_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: valid reviews, mean score, helpfulness votes and the first
    and last review time."""
    return _valid(spark, base_dir).groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("Score").alias("avg_score"),
        F.sum(F.coalesce(F.col("HelpfulnessNumerator"), F.lit(0)).cast("long")).alias("helpful_votes"),
        F.sum(F.coalesce(F.col("HelpfulnessDenominator"), F.lit(0)).cast("long")).alias("total_votes"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT ProductId, count(*) AS reviews, avg(Score) AS avg_score,
       CAST(sum(coalesce(HelpfulnessNumerator, 0)) AS BIGINT) AS helpful_votes,
       CAST(sum(coalesce(HelpfulnessDenominator, 0)) AS BIGINT) AS total_votes,
       min(Time) AS first_time, max(Time) AS last_time
FROM review_source WHERE Score BETWEEN 1 AND 5 GROUP BY ProductId
"""


def daily_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of review time: valid reviews, distinct reviewers and mean
    score."""
    df = _valid(spark, base_dir).where(F.col("Time").isNotNull())
    return df.groupBy(epoch_to_date("Time").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("UserId").alias("reviewers"),
        F.avg("Score").alias("avg_score"),
    )


DAILY_REVIEW_VOLUME_SQL = f"""
SELECT {_DAY_SQL} AS day, count(*) AS reviews, count(DISTINCT UserId) AS reviewers, avg(Score) AS avg_score
FROM review_source WHERE Score BETWEEN 1 AND 5 AND Time IS NOT NULL GROUP BY 1
"""


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: valid reviews, distinct products, mean score, helpful
    votes received and active period."""
    df = _valid(spark, base_dir).where(F.col("UserId").isNotNull())
    return df.groupBy("UserId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("ProductId").alias("products"),
        F.avg("Score").alias("avg_score"),
        F.sum(F.coalesce(F.col("HelpfulnessNumerator"), F.lit(0)).cast("long")).alias("helpful_votes"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


REVIEWER_ACTIVITY_SQL = """
SELECT UserId, count(*) AS reviews, count(DISTINCT ProductId) AS products, avg(Score) AS avg_score,
       CAST(sum(coalesce(HelpfulnessNumerator, 0)) AS BIGINT) AS helpful_votes,
       min(Time) AS first_time, max(Time) AS last_time
FROM review_source WHERE Score BETWEEN 1 AND 5 AND UserId IS NOT NULL GROUP BY UserId
"""


def reviewer_score_bias(spark: SparkSession, base_dir: str, min_reviews: int = 1) -> DataFrame:
    """Per reviewer, how their scores compare with everyone else's on the
    same products: compared reviews, their mean score, the mean score other
    reviewers gave those products (each product weighted by the reviewer's
    reviews of it) and the difference.  Products nobody else reviewed are
    left out; reviewers with fewer than ``min_reviews`` compared reviews too.

    Reviews are first summed per (reviewer, product) and per product, both
    combined map-side; the one join brings each pair its product's sums, so
    excluding the reviewer's own reviews is a subtraction.  The sums are written
    out before the join, so that adaptive execution can split the partition of a
    product with a great many reviewers."""
    df = _valid(spark, base_dir).where(F.col("UserId").isNotNull() & F.col("ProductId").isNotNull())
    pairs = df.groupBy("UserId", "ProductId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Score").cast("long")).alias("s")
    )
    pairs = materialize(pairs, "reviewer_products")
    products = materialize(pairs.groupBy("ProductId").agg(F.sum("n").alias("pn"), F.sum("s").alias("ps")), "product_scores")
    others = (F.col("ps") - F.col("s")) / (F.col("pn") - F.col("n"))
    compared = pairs.join(products, "ProductId").where(F.col("pn") > F.col("n"))
    per = compared.groupBy("UserId").agg(
        F.sum("n").alias("reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_score"),
        (F.sum(F.col("n") * others) / F.sum("n")).alias("avg_others_score"),
    )
    return per.where(F.col("reviews") >= min_reviews).select(
        "UserId", "reviews", "avg_score", "avg_others_score",
        (F.col("avg_score") - F.col("avg_others_score")).alias("bias"),
    )


REVIEWER_SCORE_BIAS_SQL = """
WITH v AS (SELECT UserId, ProductId, Score FROM review_source
           WHERE Score BETWEEN 1 AND 5 AND UserId IS NOT NULL AND ProductId IS NOT NULL),
pairs AS (SELECT UserId, ProductId, count(*) AS n, sum(Score) AS s FROM v GROUP BY 1, 2),
prod AS (SELECT ProductId, sum(n) AS pn, sum(s) AS ps FROM pairs GROUP BY 1),
j AS (SELECT UserId, n, s, (ps - s) / (pn - n) AS om FROM pairs JOIN prod USING (ProductId) WHERE pn > n),
u AS (SELECT UserId, CAST(sum(n) AS BIGINT) AS reviews, sum(s) / sum(n) AS avg_score,
             sum(n * om) / sum(n) AS avg_others_score FROM j GROUP BY UserId)
SELECT UserId, reviews, avg_score, avg_others_score, avg_score - avg_others_score AS bias FROM u
"""


def review_bursts(spark: SparkSession, base_dir: str, min_reviews: int = 3, factor: float = 3.0) -> DataFrame:
    """Days on which a product drew an unusual number of valid reviews, a
    sign of review campaigns: (product, UTC day) with at least
    ``min_reviews`` reviews and at least ``factor`` times the product's mean
    per active day on its other days (or no other active day at all).  Each
    row gives the day's reviews and mean score beside the product's other
    days, for comparison.

    Reviews are counted per (product, day), combined map-side; the
    per-product totals then run as window sums over those daily rows, at most
    one per day the product was reviewed, however many reviews it has."""
    df = _valid(spark, base_dir).where(F.col("ProductId").isNotNull() & F.col("Time").isNotNull())
    daily = df.groupBy("ProductId", epoch_to_date("Time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Score").cast("long")).alias("s")
    )
    product = Window.partitionBy("ProductId")
    totals = daily.select(
        "*",
        F.sum("n").over(product).alias("tn"),
        F.sum("s").over(product).alias("ts"),
        F.count(F.lit(1)).over(product).alias("td"),
    )
    baseline = F.when(F.col("td") > 1, (F.col("tn") - F.col("n")) / (F.col("td") - 1))
    return (
        totals.where((F.col("n") >= min_reviews) & (baseline.isNull() | (F.col("n") >= F.lit(factor) * baseline)))
        .select(
            "ProductId",
            "day",
            F.col("n").alias("reviews"),
            (F.col("td") - 1).alias("other_days"),
            baseline.alias("baseline"),
            (F.col("s") / F.col("n")).alias("avg_score"),
            F.when(F.col("tn") > F.col("n"), (F.col("ts") - F.col("s")) / (F.col("tn") - F.col("n"))).alias("other_avg_score"),
        )
    )


REVIEW_BURSTS_SQL = f"""
WITH d AS (
  SELECT ProductId, {_DAY_SQL} AS day, count(*) AS n, sum(Score) AS s FROM review_source
  WHERE Score BETWEEN 1 AND 5 AND ProductId IS NOT NULL AND Time IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT *, sum(n) OVER (PARTITION BY ProductId) AS tn, sum(s) OVER (PARTITION BY ProductId) AS ts,
         count(*) OVER (PARTITION BY ProductId) AS td FROM d)
SELECT ProductId, day, n AS reviews, CAST(td - 1 AS BIGINT) AS other_days,
       CASE WHEN td > 1 THEN (tn - n) / (td - 1) END AS baseline, s / n AS avg_score,
       CASE WHEN tn > n THEN (ts - s) / (tn - n) END AS other_avg_score
FROM t WHERE n >= 3 AND (td = 1 OR n >= 3.0 * ((tn - n) / (td - 1)))
"""


def product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews per non-null product (map-side combined aggregate)."""
    df = _valid(spark, base_dir).where(F.col("ProductId").isNotNull())
    return df.groupBy("ProductId").agg(F.count(F.lit(1)).alias("reviews"))


def top_products_by_reviews(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Products ranked by valid reviews; every product with rank <= k, ties
    at the boundary included (rank = 1 + products with strictly more).

    Only the k-th largest count reaches the driver (a top-k over the
    per-product counts).  Ranks come from a histogram of the distinct counts
    among the kept products, which has at most k rows, so no task ever sorts
    all products."""
    counts = product_counts(spark, base_dir)
    kth = counts.select("reviews").orderBy(F.desc("reviews")).limit(k).agg(F.min("reviews")).first()[0]
    if kth is None:
        return counts.select("ProductId", "reviews", F.lit(1).alias("rank")).limit(0)
    top = counts.where(F.col("reviews") >= F.lit(kth))
    above = Window.orderBy(F.desc("reviews")).rowsBetween(Window.unboundedPreceding, -1)
    hist = top.groupBy("reviews").agg(F.count(F.lit(1)).alias("n")).select(
        "reviews", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return top.join(F.broadcast(hist), "reviews").select("ProductId", "reviews", "rank")


TOP_PRODUCTS_BY_REVIEWS_SQL = """
SELECT ProductId, reviews, CAST(rank AS INTEGER) AS rank FROM (
  SELECT ProductId, count(*) AS reviews, rank() OVER (ORDER BY count(*) DESC) AS rank
  FROM review_source WHERE Score BETWEEN 1 AND 5 AND ProductId IS NOT NULL GROUP BY ProductId)
WHERE rank <= 100
"""


def most_helpful_reviews_per_product(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """For each product, its ``n`` most helpful valid reviews (votes
    descending, then Id).  Spark limits each window group before the shuffle,
    so a very popular product sends only ``n`` rows per task."""
    df = _valid(spark, base_dir).where(F.col("ProductId").isNotNull())
    votes = F.coalesce(F.col("HelpfulnessNumerator"), F.lit(0))
    w = Window.partitionBy("ProductId").orderBy(F.desc("votes"), F.asc("Id"))
    return (
        df.select("ProductId", "Id", votes.alias("votes"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("ProductId", F.col("rank").cast("int"), "Id", F.col("votes").cast("int"))
    )


MOST_HELPFUL_REVIEWS_PER_PRODUCT_SQL = """
SELECT ProductId, CAST(rank AS INTEGER) AS rank, Id, CAST(votes AS INTEGER) AS votes FROM (
  SELECT ProductId, Id, coalesce(HelpfulnessNumerator, 0) AS votes,
         row_number() OVER (PARTITION BY ProductId ORDER BY coalesce(HelpfulnessNumerator, 0) DESC, Id) AS rank
  FROM review_source WHERE Score BETWEEN 1 AND 5 AND ProductId IS NOT NULL)
WHERE rank <= 3
"""


def score_distribution_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month and score: valid reviews and their share of the month."""
    df = _valid(spark, base_dir).where(F.col("Time").isNotNull())
    counts = df.groupBy(epoch_month("Time").alias("month"), "Score").agg(F.count(F.lit(1)).alias("reviews"))
    # At most five rows per month share a window partition.
    total = F.sum("reviews").over(Window.partitionBy("month"))
    return counts.select("month", F.col("Score").cast("int"), "reviews", (F.col("reviews") / total).alias("share"))


SCORE_DISTRIBUTION_BY_MONTH_SQL = f"""
SELECT month, Score, reviews, reviews / sum(reviews) OVER (PARTITION BY month) AS share FROM (
  SELECT {_MONTH_SQL} AS month, Score, count(*) AS reviews
  FROM review_source WHERE Score BETWEEN 1 AND 5 AND Time IS NOT NULL GROUP BY 1, 2)
"""


def product_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and UTC month: reviews and mean score, with running totals
    up to that month.  The running window sees one row per product-month."""
    df = _valid(spark, base_dir).where(F.col("ProductId").isNotNull() & F.col("Time").isNotNull())
    monthly = df.groupBy("ProductId", epoch_month("Time").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("Score").alias("_sum")
    )
    w = Window.partitionBy("ProductId").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "ProductId",
        "month",
        "reviews",
        (F.col("_sum") / F.col("reviews")).alias("avg_score"),
        F.sum("reviews").over(w).alias("cumulative_reviews"),
        (F.sum("_sum").over(w) / F.sum("reviews").over(w)).alias("cumulative_avg_score"),
    )


PRODUCT_SCORE_TREND_SQL = f"""
SELECT ProductId, month, reviews, s / reviews AS avg_score,
       CAST(sum(reviews) OVER w AS BIGINT) AS cumulative_reviews,
       sum(s) OVER w / sum(reviews) OVER w AS cumulative_avg_score
FROM (SELECT ProductId, {_MONTH_SQL} AS month, count(*) AS reviews, sum(Score) AS s
      FROM review_source WHERE Score BETWEEN 1 AND 5 AND ProductId IS NOT NULL AND Time IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY ProductId ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def review_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per score: valid reviews and mean and largest word count of the
    cleaned text (null text counts as the fill text)."""
    df = _valid(spark, base_dir)
    text = F.coalesce(F.col("Text"), F.lit(REVIEW_DEFAULTS["Text"]))
    return df.groupBy(F.col("Score").cast("int").alias("Score")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(word_count(text)).alias("avg_words"),
        F.max(word_count(text)).cast("int").alias("max_words"),
    )


REVIEW_LENGTH_STATS_SQL = """
SELECT Score, count(*) AS reviews, avg(w) AS avg_words, CAST(max(w) AS INTEGER) AS max_words FROM (
  SELECT Score, len(regexp_extract_all(coalesce(Text, 'No text provided'), '[^ \\t\\n\\r\\xa0]+')) AS w
  FROM review_source WHERE Score BETWEEN 1 AND 5) GROUP BY Score
"""


def helpfulness_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per score: valid reviews, reviews with votes, and the mean helpful
    share over voted reviews."""
    df = _valid(spark, base_dir)
    voted = F.col("HelpfulnessDenominator") >= 1
    ratio = F.when(voted, F.coalesce(F.col("HelpfulnessNumerator"), F.lit(0)) / F.col("HelpfulnessDenominator"))
    return df.groupBy(F.col("Score").cast("int").alias("Score")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(voted, 1)).alias("voted"),
        F.avg(ratio).alias("avg_ratio"),
    )


HELPFULNESS_BY_SCORE_SQL = """
SELECT Score, count(*) AS reviews, count(CASE WHEN HelpfulnessDenominator >= 1 THEN 1 END) AS voted,
       avg(CASE WHEN HelpfulnessDenominator >= 1 THEN coalesce(HelpfulnessNumerator, 0) / HelpfulnessDenominator END) AS avg_ratio
FROM review_source WHERE Score BETWEEN 1 AND 5 GROUP BY Score
"""


def duplicate_review_texts(spark: SparkSession, base_dir: str, min_length: int = 20) -> DataFrame:
    """Review texts posted more than once, ignoring case and surrounding white
    space: first id, rows, distinct products and users per text key."""
    df = read_table(spark, base_dir, SOURCE).where(F.col("Text").isNotNull())
    keyed = df.select(text_key("Text").alias("k"), "Id", "ProductId", "UserId").where(F.length("k") >= min_length)
    keyed = keyed.withColumn("k", F.sha2("k", 256))  # texts are long to shuffle
    return (
        keyed.groupBy("k")
        .agg(
            F.min("Id").alias("first_id"),
            F.count(F.lit(1)).alias("reviews"),
            F.countDistinct("ProductId").alias("products"),
            F.countDistinct("UserId").alias("users"),
        )
        .where(F.col("reviews") >= 2)
        .select("first_id", "reviews", "products", "users")
    )


DUPLICATE_REVIEW_TEXTS_SQL = """
SELECT min(Id) AS first_id, count(*) AS reviews, count(DISTINCT ProductId) AS products, count(DISTINCT UserId) AS users
FROM (SELECT lower(regexp_replace(Text, '^[ \\t\\n\\r\\xa0]+|[ \\t\\n\\r\\xa0]+$', '', 'g')) AS k, Id, ProductId, UserId
      FROM review_source WHERE Text IS NOT NULL)
WHERE length(k) >= 20 GROUP BY k HAVING count(*) >= 2
"""
