"""Near-duplicate search with MinHash and locality-sensitive hashing.

Every document becomes the set of its distinct tokens.  Documents with the
same set are first collapsed to one representative (exact copies are found by
grouping, not by pairing).  Each representative gets ``bands * rows`` MinHash
values; documents that agree on all ``rows`` values
of some band share a bucket and become candidates.  Candidates are verified
with the exact Jaccard similarity, so the output holds no false pairs; the
band shape sets recall: a pair at similarity s is found with probability
1 - (1 - s**rows)**bands (0.999 at s = 0.9 for 12 bands of 8 rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.session import materialize, spread

TOKEN_PATTERN = "[\\p{L}\\p{N}]+"


def token_set(text) -> Column:
    """Distinct lower-cased maximal runs of Unicode letters and digits."""
    t = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.transform(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), F.lit(0)), F.lower))


def minhash_bands(sets: DataFrame, id_col: str, tokens_col: str, bands: int, rows: int) -> DataFrame:
    """``(id, band, bucket)``: for each band, a 64-bit hash of ``rows`` MinHash
    values of the token set.

    The tokens are exploded and every hash is an ordinary generated-code
    expression; the per-set minima are one grouped aggregate, which Spark
    combines map-side (a set's tokens sit together after the explode), so the
    shuffle carries about one row per set."""
    n = bands * rows
    exploded = sets.select(F.col(id_col).alias("_id"), F.explode(tokens_col).alias("_t"))
    minima = exploded.groupBy("_id").agg(*[F.min(F.xxhash64(F.lit(i), "_t")).alias(f"m{i}") for i in range(n)])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)]) for b in range(bands)])
    return minima.select(F.col("_id").alias(id_col), F.posexplode(keys).alias("band", "bucket"))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.9,
    min_tokens: int = 5,
    bands: int = 12,
    rows: int = 8,
) -> DataFrame:
    """Pairs ``(id_a < id_b, jaccard)`` of documents whose token sets have
    Jaccard similarity of at least ``threshold``."""
    toks = spread(docs.where(F.col(text_col).isNotNull()), id_col).select(
        F.col(id_col).alias("id"), F.array_sort(token_set(text_col)).alias("tokens")
    ).where(F.size("tokens") >= min_tokens)
    # Token sets are used by several branches below: tokenise once and keep
    # the result in the shared checkpoint folder (this also cuts the lineage).
    keyed = materialize(toks.withColumn("set_key", F.sha2(F.array_join("tokens", " "), 256)), "token_sets")
    # One representative per distinct token set (the smallest id).
    reps = keyed.groupBy("set_key").agg(F.min("id").alias("rep"), F.first("tokens").alias("tokens"))
    reps = materialize(reps, "token_set_representatives")
    buckets = minhash_bands(reps, "rep", "tokens", bands, rows)
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.rep") < F.col("b.rep")))
        .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b"))
        .distinct()
    )
    ta = reps.select(F.col("rep").alias("rep_a"), F.col("tokens").alias("ta"))
    tb = reps.select(F.col("rep").alias("rep_b"), F.col("tokens").alias("tb"))
    similar = (
        candidates.join(ta, "rep_a")
        .join(tb, "rep_b")
        .select("rep_a", "rep_b", jaccard(F.col("ta"), F.col("tb")).alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold))
    )
    members = keyed.join(reps.select("set_key", "rep"), "set_key").select("rep", "id")
    # Copies of one set pair with each other at similarity 1 ...
    ma, mb = members.alias("ma"), members.alias("mb")
    copies = ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.id") < F.col("mb.id"))).select(
        F.col("ma.id").alias("id_a"), F.col("mb.id").alias("id_b"), F.lit(1.0).alias("jaccard")
    )
    # ... and every member of two similar sets pairs across them.
    xa = members.select(F.col("rep").alias("rep_a"), F.col("id").alias("x"))
    xb = members.select(F.col("rep").alias("rep_b"), F.col("id").alias("y"))
    across = similar.join(xa, "rep_a").join(xb, "rep_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    )
    return copies.unionByName(across)
