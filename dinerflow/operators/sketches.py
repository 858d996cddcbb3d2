"""Approximate counting that runs in one pass and merges across tasks.

* Distinct counts use Spark's HLL sketch aggregate (Apache DataSketches), whose
  small-cardinality modes keep exact coupons, so small groups come out exact.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which tasks build
  from their own rows and Spark merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.session import materialize

#: A sketch that tracks n items is off by at most this number, divided by n, of its rows.
SKETCH_ERROR = 3.5
#: Groups of items that have a sketch of their own.
PARTS = 32


def approx_distinct(c, lg_k: int = 12) -> Column:
    """Estimated distinct non-null values (relative error about 1.6% at lg_k=12)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)))


def heavy_hitters(df: DataFrame, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, with estimated counts.

    All such items are found, and none with less than 0.9 of that share.  Estimates are
    within 0.001 of the number of rows.  ``share`` is 0.0001 or more.  Items are dealt over ``PARTS`` groups with a
    sketch each, so no task merges the sketches of all others.  Only the number of rows
    reaches the driver."""
    error = min(0.001, 0.05 * share)
    tracked = min(1_000_000, int(SKETCH_ERROR / error) + 1)
    most = int(1 / (0.9 * share)) + 1
    value = F.col(item).cast("string")
    filled = df.select(value.alias("item")).where("item is not null").groupBy(F.pmod(F.xxhash64("item"), F.lit(PARTS)).alias("part"))
    top = filled.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    # Written once: both the total and the hits read the sketches' results.
    top = materialize(top, "frequent_items")
    total = top.agg(F.sum("rows")).first()[0] or 0
    hits = top.selectExpr("inline(top)").where(F.col("count") >= (share - error) * total)
    return hits.select(F.col("item").alias(item), F.col("count").cast("double").alias("est_reviews"))
