"""Benchmark decontamination: find documents that hold passages of a benchmark.

Everything runs in Spark's own functions.  Windows as long as a benchmark item
are laid where a document shares a run of five words with it; no other window
can be alike.  A window and an item are compared if their 64-bit SimHashes over
words differ in at most ``RADIUS`` bits.  At least one of the fingerprints' eight
blocks then differs in at most two bits, so an item's blocks, with every change of
up to two bits, serve as join keys for the blocks of windows.  The multiset Jaccard
similarity of the runs of five words then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.session import materialize, read_table

SIMILARITY, RUN = 0.8, 5
#: Fingerprints have eight blocks of eight bits.  If every block differed in more than
#: two bits, the whole would differ in at least 24.
BLOCKS, BLOCK_BITS, CHANGED_BITS = 8, 8, 2
RADIUS = BLOCKS * (CHANGED_BITS + 1) - 1
CHANGES = [c for c in range(1 << BLOCK_BITS) if c.bit_count() <= CHANGED_BITS]

#: Rows of runs or blocks of all items together that may be broadcast: about 100 MB.
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """A text's words: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def runs_of(words: Column, step: int = 1) -> Column:
    """Hashes of every ``step``-th run of ``RUN`` words; a shorter text is one run.

    ``words`` has to be a column of its own, as it is read again for every run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - RUN + 1, F.lit(1)), F.lit(step))
    return F.transform(F.when(F.size(words) > 0, starts).otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, RUN)))


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: a bit is set if more words' hashes have it set than not."""

    def bit(hashes: Column, i: int) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1)).cast("int"))
        return F.when(votes * 2 > F.size(hashes), F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))

    value = bit(words, 0)
    for i in range(1, 64):
        value = value.bitwiseOR(bit(words, i))
    return value


def blocks_of(fingerprint: Column) -> list[Column]:
    """The values of a fingerprint's blocks."""
    return [F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(BLOCKS)]


def block_keys(fingerprint: Column, changes: list[int]) -> Column:
    """Each block's value under each change, together with the block's place."""
    placed = F.array(*(block + (i << BLOCK_BITS) for i, block in enumerate(blocks_of(fingerprint))))
    return F.flatten(F.transform(F.array(*map(F.lit, changes)), lambda change: F.transform(placed, lambda block: block.bitwiseXOR(change))))


def text_key(text: Column) -> Column:
    """Tells rows apart that have the same id or none."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def multiset_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays in which repeated values count repeatedly."""
    times = lambda values, key: F.size(F.filter(values, lambda v: v == key))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, key: n + F.least(times(a, key), times(b, key)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_passages(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Returns ``doc_id, item_id, similarity, start_word, text_key`` for each item of
    which a document has a window of the same length with a similarity of at least
    ``least``; of several windows the most similar, then the first.  Items
    without words are in no document, and an item shorter than a run only in
    documents of just its words.  Rows with the same id, or none, count as
    different documents if their texts differ; ``text_key`` tells them apart."""
    words = F.col("words")
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = materialize(items.withColumns({"n": F.size(words), "runs": runs_of(words)}), "benchmark_items")
    # A window this alike keeps a stretch of unchanged runs of at least this length.
    count = F.size("runs")
    changed = F.floor(count * (1 - least) + 1e-9)
    number, total, step = items.agg(F.count("*"), F.sum(count), F.min(F.ceil((count - changed) / (changed + 1)))).first()
    small = lambda df, rows: F.broadcast(df) if rows <= BROADCAST_ROWS else df
    total = total or 0

    places = items.select("item_id", "n", F.posexplode("runs").alias("place", "run"))
    key = text_key(F.col("text")).alias("text_key")
    sampled = docs.select(F.col("doc_id").cast("long"), key, words_of(F.col("text")).alias("words")).select("doc_id", "text_key", F.posexplode(runs_of(words, step or 1)).alias("at", "run"))
    start = F.greatest(F.col("at") * (step or 1) - F.col("place"), F.lit(0))
    windows = sampled.join(small(places, total), "run").select("doc_id", "text_key", start.alias("start"), "n").distinct()
    hits = materialize(windows.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("windows")), "benchmark_windows")

    hits = hits.withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    texts = docs.select(F.col("doc_id").cast("long"), key, "text")
    same = texts["doc_id"].eqNullSafe(hits["hit_id"]) & (texts["text_key"] == hits["hit_key"])
    found = texts.join(hits, same).select("doc_id", "text_key", "windows", words_of(F.col("text")).alias("words"))
    found = found.select("doc_id", "text_key", F.explode(F.transform("windows", lambda w: F.struct(w["start"].alias("start"), F.slice(words, w["start"] + 1, w["n"]).alias("words")))).alias("window"))
    found = materialize(found.select("doc_id", "text_key", "window.start", "window.words").where(F.size("words") > 0), "benchmark_texts")

    hashed = lambda df: df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("fingerprint", simhash(F.col("hashes")))
    known = hashed(items).select(F.col("item_id").alias("known_id"), F.col("runs").alias("item_runs"), F.col("fingerprint").alias("known_fingerprint"))
    known = materialize(known, "benchmark_fingerprints")
    blocks = known.select(F.col("known_id").alias("item_id"), F.col("known_fingerprint").alias("item_fingerprint")).distinct()
    blocks = blocks.withColumn("block", F.explode(block_keys(F.col("item_fingerprint"), CHANGES)))
    signed = materialize(hashed(found).select("doc_id", "text_key", "start", "fingerprint", runs_of(words).alias("runs")), "window_fingerprints")
    near = signed.withColumn("block", F.explode(block_keys(F.col("fingerprint"), [0]))).join(small(blocks, number * BLOCKS * len(CHANGES)), "block")
    apart = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    alike = F.array_position(F.array(*(F.bit_count(b) <= CHANGED_BITS for b in blocks_of(apart))), True)
    first = F.shiftright("block", BLOCK_BITS) == alike - 1  # each pair once, by its first block that is alike
    near = near.where((F.bit_count(apart) <= RADIUS) & first)
    near = near.join(small(known, total), (F.col("item_fingerprint") == F.col("known_fingerprint")) & F.col("item_id").eqNullSafe(F.col("known_id")))
    near = near.withColumn("similarity", multiset_similarity(F.col("runs"), F.col("item_runs"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return near.groupBy("doc_id", "text_key", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "text_key")


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_passages(docs, items, least).select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")).distinct()
    leaked = materialize(found, "contaminated")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (text_key(docs["text"]) == leaked["leaked_key"]), "left_anti")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
