"""Products to recommend beside a product: those with the most similar reviewers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.operators.reviews import valid_score
from dinerflow.session import materialize, read_table


#: Pairs of sets that one task finds and counts, on average: about 100 MB.
PAIRS = 1_000_000


def meeting_sets(own: DataFrame, pairs_per_task: int = PAIRS) -> tuple[DataFrame, int]:
    """Each two sets (``set``, ``other_set``, the smaller first) once per member that they
    share, and the number of tasks they are found in.

    ``own`` has distinct rows of ``set`` and ``member``.  A few rows can give very many
    pairs, so the tasks follow from the pairs and not from the size of ``own``, and the
    sets of a member with too many pairs for one task are dealt over several."""
    counts = own.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    counts = materialize(counts.select("member", (F.col("sets") * (F.col("sets") - 1) / 2).alias("pairs")), "member_pairs")
    tasks = max(own.sparkSession.sparkContext.defaultParallelism, math.ceil((counts.agg(F.sum("pairs")).first()[0] or 0) / pairs_per_task))
    dealt = own.join(counts, "member").withColumn("shares", F.ceil(F.col("pairs") / pairs_per_task).cast("int"))
    one = dealt.select("member", F.pmod(F.xxhash64("set"), "shares").cast("int").alias("share"), "set")
    other = dealt.select("member", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("set").alias("other_set"))
    key = ["member", "share"]
    met = one.repartition(tasks, *key).join(other.repartition(tasks, *key), key).where("set < other_set")
    return met.select("set", "other_set"), tasks


def most_similar_sets(members: DataFrame, owner: str, member: str, k: int) -> DataFrame:
    """For every ``owner``, the ``k`` others whose sets of ``member`` values are most
    alike by Jaccard similarity, and all that tie with the last: ``owner, other, shared,
    similarity``.  Rows with a null in either column are left out.

    Owners with equal sets, such as all that have the same single member, are compared
    as one.  Equal sets are told by two 64-bit sums of hashes and their size, so none
    is gathered."""
    pairs = materialize(members.select(F.col(owner).alias("owner"), F.col(member).alias("member")).dropna().distinct(), "set_members")
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"hash_{seed}") for seed in (1, 2)]
    described = materialize(pairs.groupBy("owner").agg(F.count("*").alias("size"), *hashes), "described_sets")
    key = ["size", "hash_1", "hash_2"]
    named = materialize(described.groupBy(*key).agg(F.min("owner").alias("set"), F.count("*").alias("owners")), "named_sets")
    owners = materialize(described.join(named, key).select("owner", "set", "size", "owners"), "set_owners")
    sets = owners.where("owner = set").select("set", "size", "owners")
    own = materialize(pairs.join(sets, F.col("owner") == F.col("set")).select("set", "member"), "distinct_sets")
    meeting, tasks = meeting_sets(own)
    shared = materialize(meeting.groupBy("set", "other_set").agg(F.count("*").alias("shared")), "shared_members")
    both = shared.unionByName(shared.select(F.col("other_set").alias("set"), F.col("set").alias("other_set"), "shared"))
    sizes = sets.select(F.col("set").alias("other_set"), F.col("size").alias("other_size"), F.col("owners").alias("others"))
    compared = both.join(sets, "set").join(sizes, "other_set").repartition(tasks, "set")
    compared = compared.withColumn("similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
    # Owners that are more alike: the others of the same set, and those of closer sets.
    up_to = F.sum("others").over(Window.partitionBy("set").orderBy(F.desc("similarity")))
    level = F.sum("others").over(Window.partitionBy("set", "similarity"))
    closest = compared.withColumn("closer", F.col("owners") - 1 + up_to - level).where(F.col("closer") < k)
    equal = sets.where("owners > 1").select("set", F.col("set").alias("other_set"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    chosen = materialize(closest.select("set", "other_set", "shared", "similarity").unionByName(equal), "closest_sets")
    others = owners.select(F.col("owner").alias("other"), F.col("set").alias("other_set"))
    expanded = chosen.join(owners.select("owner", "set"), "set").join(others, "other_set").where("owner != other")
    return expanded.select("owner", "other", "shared", "similarity")


def product_also_reviewed(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products (with ties) whose reviewers overlap most with its own."""
    reviews = read_table(spark, base_dir, "review_source").where(valid_score())
    found = most_similar_sets(reviews, "ProductId", "UserId", k)
    return found.select(F.col("owner").alias("ProductId"), F.col("other").alias("also_reviewed"), F.col("shared").alias("shared_reviewers"), "similarity")


PRODUCT_ALSO_REVIEWED_SQL = """
WITH reviewers AS (SELECT DISTINCT ProductId, UserId FROM review_source WHERE Score BETWEEN 1 AND 5 AND ProductId IS NOT NULL AND UserId IS NOT NULL),
sizes AS (SELECT ProductId, count(*) AS n FROM reviewers GROUP BY ProductId),
shared AS (SELECT a.ProductId, b.ProductId AS also_reviewed, count(*) AS shared_reviewers
           FROM reviewers a JOIN reviewers b ON a.UserId = b.UserId AND a.ProductId <> b.ProductId GROUP BY ALL)
SELECT s.ProductId, also_reviewed, shared_reviewers, shared_reviewers / (a.n + b.n - shared_reviewers) AS similarity
FROM shared s JOIN sizes a ON a.ProductId = s.ProductId JOIN sizes b ON b.ProductId = also_reviewed
QUALIFY rank() OVER (PARTITION BY s.ProductId ORDER BY similarity DESC) <= 10
"""
