"""Listings whose price is far above what is usual in their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.functions.money import listing_cost
from dinerflow.plans.restaurant_reports import _COST_SQL
from dinerflow.session import materialize, read_table

#: Size of the quantile sketches.  Up to so many costs a sketch is exact, and beyond that
#: its rank error is about 0.1%.
SKETCH_SIZE = 4096


def cost_outliers(listings: DataFrame, factor: float = 3) -> DataFrame:
    """Listings (``id, restaurant_id, name, cost``) whose parsed cost exceeds ``factor``
    times the median of their city's, with both numbers.

    Medians come from KLL sketches, which tasks build from their own rows and Spark
    merges, so no city's costs are sorted or gathered in one place.  Repeated listings
    count each time.  Listings without city or parsed cost are left out."""
    priced = listings.select(F.col("id").alias("city"), "restaurant_id", "name", "cost", listing_cost("cost").alias("parsed_cost"))
    priced = priced.where("city is not null and parsed_cost is not null")
    sketches = priced.groupBy("city").agg(F.kll_sketch_agg_double("parsed_cost", SKETCH_SIZE).alias("sketch"))
    medians = sketches.select("city", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("city_median"))
    return priced.join(materialize(medians, "city_medians"), "city").where(F.col("parsed_cost") > factor * F.col("city_median"))


def restaurant_cost_outliers(spark: SparkSession, base_dir: str, factor: float = 3) -> DataFrame:
    """Likely errors of price parsing or data entry among scraped and partner listings."""
    columns = ["id", "restaurant_id", "name", "cost"]
    tables = [read_table(spark, base_dir, t).select(*columns) for t in ("restaurant_listings", "partner_listings")]
    return cost_outliers(tables[0].unionByName(tables[1]), factor)


# The exact median; the same as that of the sketches for cities of up to SKETCH_SIZE costs.
RESTAURANT_COST_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT id AS city, restaurant_id, name, cost, {_COST_SQL} AS parsed_cost
  FROM (SELECT id, restaurant_id, name, cost FROM restaurant_listings UNION ALL SELECT id, restaurant_id, name, cost FROM partner_listings)),
medians AS (SELECT city, quantile_disc(parsed_cost, 0.5) AS city_median FROM priced WHERE parsed_cost IS NOT NULL GROUP BY city)
SELECT city, restaurant_id, name, cost, parsed_cost, city_median FROM priced JOIN medians USING (city) WHERE parsed_cost > 3 * city_median
"""
