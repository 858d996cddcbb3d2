"""Training features of reviews: what was known just before each was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.functions.epoch import DAY_SECONDS
from dinerflow.operators.reviews import valid_score
from dinerflow.session import materialize, read_table


def with_earlier_totals(df: DataFrame, key: str, time: str, totals: dict[str, Column]) -> DataFrame:
    """Add, per row, aggregates over the rows of the same ``key`` with a smaller ``time``.

    ``totals`` maps new columns to ``sum``, ``count`` or ``max`` aggregates, which are
    null where nothing is earlier.  A null key matches nothing.

    A key's rows are split by day: totals of whole days are running sums over one row
    per day, and only the rows of the same day are walked one by one.  So a key with a
    large share of all rows is spread over as many tasks as it has busy days.  The
    daily totals are read back from a table, which lets Spark split a busy day's join."""
    day = F.floor(F.col(time) / DAY_SECONDS)
    keyed = df.withColumn("_day", day)
    daily = keyed.where(F.col(key).isNotNull()).groupBy(key, "_day").agg(*[total.alias(name) for name, total in totals.items()])
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    merged = [(F.max(n) if n.endswith("_time") else F.sum(n)).over(before).alias(f"_{n}") for n in totals]
    daily = materialize(daily.select(F.col(key).alias("_key"), F.col("_day").alias("_of"), *merged), "daily_totals")
    # Rows without a key would all meet in one group; each gets a group of its own.
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    same_day = Window.partitionBy(key, "_day", "_alone").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    own = keyed.withColumn("_alone", alone).withColumns({n: total.over(same_day) for n, total in totals.items()})
    joined = own.join(daily, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of")), "left")

    def both(name: str) -> Column:
        earlier, today = F.col(f"_{name}"), F.col(name)
        return F.greatest(earlier, today) if name.endswith("_time") else F.coalesce(earlier + today, earlier, today)

    return joined.select(*df.columns, *[both(n).alias(n) for n in totals])


def history_features(reviews: DataFrame) -> DataFrame:
    """One row per valid review (Score 1 to 5, with a time): counts, mean scores, votes
    and last time of its reviewer's earlier reviews, and of its product's.

    Reviews of the same second are not earlier.  Without earlier reviews counts and sums
    are 0 and the rest null.  Later reviews change no row."""
    valid = reviews.where(valid_score() & F.col("Time").isNotNull())
    votes = {n: F.coalesce(F.col(c), F.lit(0)).cast("long") for n, c in (("helpful", "HelpfulnessNumerator"), ("votes", "HelpfulnessDenominator"))}
    rows = valid.select("Id", "UserId", "ProductId", F.col("Score").cast("long").alias("Score"), "Time", *[v.alias(n) for n, v in votes.items()])
    by_reviewer = {
        "reviewer_reviews": F.count("Score"), "reviewer_score": F.sum("Score"), "reviewer_helpful_votes": F.sum("helpful"),
        "reviewer_total_votes": F.sum("votes"), "reviewer_last_time": F.max("Time"),
    }
    by_product = {"product_reviews": F.count("Score"), "product_score": F.sum("Score")}
    known = with_earlier_totals(with_earlier_totals(rows, "UserId", "Time", by_reviewer), "ProductId", "Time", by_product)

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    def mean(side: str) -> Column:
        return F.when(F.col(f"{side}_reviews") > 0, F.col(f"{side}_score") / F.col(f"{side}_reviews")).alias(f"{side}_avg_score")

    return known.select(
        "Id", count("reviewer_reviews"), mean("reviewer"), count("reviewer_helpful_votes"), count("reviewer_total_votes"),
        "reviewer_last_time", count("product_reviews"), mean("product"),
    )


def review_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of every valid review of the source, from the reviews before it."""
    return history_features(read_table(spark, base_dir, "review_source"))


REVIEW_HISTORY_FEATURES_SQL = """
SELECT Id, CASE WHEN UserId IS NULL THEN 0 ELSE count(*) OVER u END AS reviewer_reviews,
       CASE WHEN UserId IS NOT NULL THEN avg(Score) OVER u END AS reviewer_avg_score,
       CASE WHEN UserId IS NULL THEN 0 ELSE coalesce(sum(coalesce(HelpfulnessNumerator, 0)) OVER u, 0) END AS reviewer_helpful_votes,
       CASE WHEN UserId IS NULL THEN 0 ELSE coalesce(sum(coalesce(HelpfulnessDenominator, 0)) OVER u, 0) END AS reviewer_total_votes,
       CASE WHEN UserId IS NOT NULL THEN max(Time) OVER u END AS reviewer_last_time,
       CASE WHEN ProductId IS NULL THEN 0 ELSE count(*) OVER p END AS product_reviews,
       CASE WHEN ProductId IS NOT NULL THEN avg(Score) OVER p END AS product_avg_score
FROM review_source WHERE Score BETWEEN 1 AND 5 AND Time IS NOT NULL
WINDOW u AS (PARTITION BY UserId ORDER BY Time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       p AS (PARTITION BY ProductId ORDER BY Time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
