"""Publish flat listings as the chunk files that the restaurant jobs read."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.functions.jsontext import is_json, quote_json_string
from dinerflow.plans.page_export import number_rows
from dinerflow.plans.restaurant_jobs import flatten_and_write
from dinerflow.session import job_dir, read_table
from dinerflow.sinks.files import overwrite_snapshot
from dinerflow.sinks.named_text import write_named_text
from dinerflow.sources.chunks import FLAT_COLUMNS, LISTING_FIELDS, read_chunk_files

log = logging.getLogger(__name__)


def _object(members: dict[str, Column]) -> Column:
    """JSON object of members given as JSON texts, without those that are null."""
    return F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{name}":'), text) for name, text in members.items()]), F.lit("}"))


def city_entries(listings: DataFrame, most: int = 1000) -> DataFrame:
    """Gather listings into JSON entries of one ``id`` and ``link`` each (nulls are equal):
    ``id, link, part, entry``.

    An entry holds up to ``most`` listings and no restaurant twice, and each id and link
    has as few entries as that allows.  Its listings are numbered in the order of their
    restaurants and dealt out in turn, so copies of a restaurant never meet.  The
    numbering is by ranges of restaurants, so a city with most listings is spread."""
    listings = listings.where(F.col("restaurant_id").isNotNull())
    copies = listings.groupBy("id", "link", "restaurant_id").agg(F.count("*").alias("n"))
    needed = F.greatest(F.ceil(F.sum("n") / most), F.max("n"))
    parts = copies.groupBy(F.col("id").alias("_id"), F.col("link").alias("_link")).agg(needed.alias("parts"))
    numbered = number_rows(listings.withColumn("place", F.struct("id", "link", "restaurant_id")), "place")
    dealt = numbered.join(parts, F.col("id").eqNullSafe(F.col("_id")) & F.col("link").eqNullSafe(F.col("_link")))
    fields = {f: quote_json_string(f) for f in LISTING_FIELDS} | {"menu": F.when(is_json("menu"), F.col("menu"))}
    member = F.concat(quote_json_string("restaurant_id"), F.lit(":"), _object(fields))
    members = dealt.groupBy("id", "link", (F.col("row") % F.col("parts")).alias("part")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    restaurants = F.concat(F.lit("{"), F.array_join("members", ",\n"), F.lit("}"))
    return members.select("id", "link", "part", _object({"id": quote_json_string("id"), "link": quote_json_string("link"), "restaurants": restaurants}).alias("entry"))


def write_chunks(entries: DataFrame, folder: str, size: int = 50) -> None:
    """Write entries as ``chunk_1.json``, ``chunk_2.json`` and so on below ``folder``: JSON
    arrays of ``size`` entries, the last perhaps with fewer."""
    numbered = number_rows(entries.select(F.struct("id", "link", "part").alias("place"), "entry"), "place")
    files = numbered.groupBy((F.floor(F.col("row") / size) + 1).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("row", "entry")))["entry"].alias("entries"))
    body = F.concat(F.lit("["), F.array_join("entries", ",\n"), F.lit("]"))
    write_named_text(files.select(F.format_string("chunk_%d.json", "chunk").alias("path"), body.alias("body")), folder)


def publish_listings(listings: DataFrame, out_dir: str, most: int = 1000, size: int = 50) -> DataFrame:
    """Write ``listings`` as chunk files and return what the restaurant jobs read from them.

    Every listing with a ``restaurant_id`` comes back as often as it occurs.  Null columns
    and menus that aren't JSON are left out of the files.  The table ``<out_dir>/report``
    lists the menus and the listings left out."""
    reason = F.when(F.col("restaurant_id").isNull(), "no_restaurant_id").when(F.col("menu").isNotNull() & ~is_json("menu"), "menu_not_json")
    overwrite_snapshot(listings.withColumn("reason", reason).where("reason is not null"), f"{out_dir}/report")
    log.info("listings and menus left out are in %s/report", out_dir)
    write_chunks(city_entries(listings, most), f"{out_dir}/chunks", size)
    spark = listings.sparkSession
    return flatten_and_write(spark, read_chunk_files(spark, f"{out_dir}/chunks"), f"{out_dir}/listings")


def listings_to_chunk_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish scraped and partner listings together, for the jobs that start from chunk files."""
    tables = [read_table(spark, base_dir, t).select(*FLAT_COLUMNS) for t in ("restaurant_listings", "partner_listings")]
    return publish_listings(tables[0].unionByName(tables[1]), out_dir or job_dir(spark, "listings_to_chunk_files"))
