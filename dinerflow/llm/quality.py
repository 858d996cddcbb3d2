"""Quality filter by importance resampling.

Two generative models of hashed n-grams are counted: one over documents known
to be good (the target) and one over the whole corpus.  A document's weight is
the ratio of its likelihoods under both.  Gumbel noise added to the logarithm
of the weight and a cut at the k-th largest sum draw k documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import Memo, mix
from dinerflow.session import materialize, read_table

BUCKETS = 1 << 14
#: Labelled good documents that the target model is fitted on, at most.
TARGET_ROWS = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TOKEN = re.compile(r"[^\W_]+|[\W_]+")


def _tokens(run: str) -> bytes:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in _TOKEN.findall(run.lower())], np.uint64).tobytes()


_HASHES = Memo(_tokens, limit=200_000)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words and symbol runs and of their pairs.

    Bucket 0 stands for every run of three tokens that occurred earlier in the
    same text, whichever tokens they are, so that repetition has a weight."""
    tokens = np.frombuffer(b"".join(map(_HASHES.__getitem__, (text or "").split())), np.uint64)
    if not len(tokens):
        return np.empty(0, np.int64)
    pairs = mix(tokens[:-1] * _STEP + tokens[1:])
    threes = pairs[:-1] * _STEP + tokens[2:]
    repeats = len(threes) - len(np.unique(threes))
    hashed = np.concatenate([tokens, pairs]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.concatenate([np.zeros(repeats, np.int64), hashed.astype(np.int64)])


def log_ratios(docs: DataFrame, target_ids: list[int]) -> list[float]:
    """Per bucket, the logarithm of its share in the target over its share in the
    corpus.  Every document is counted; tasks add up their own counts first."""
    target = np.sort(np.array(target_ids, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            ids = np.array([-1 if i is None else i for i in batch.column(0).to_pylist()], np.int64)
            for known, text in zip(np.isin(ids, target), batch.column(1)):
                counts = np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
                raw += counts
                if known:
                    good += counts
        at = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(at), pa.array(raw[at]), pa.array(good[at])], names=["bucket", "raw", "good"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect()
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, k in rows:
        raw[bucket] += n
        good[bucket] += k
    return (np.log(good / good.sum()) - np.log(raw / raw.sum())).tolist()


def resampling_keys(docs: DataFrame, ratios: list[float], seed: int = 0, name: str = "sampling_key") -> DataFrame:
    """``docs`` with a further column ``name``: log weight plus Gumbel noise.

    The noise follows from ``doc_id`` and ``seed``, so a repeated task draws it
    again.  A text without words has weight 1.  ``docs`` may have any columns
    beside ``doc_id`` and ``text``, but none called ``name``."""
    weights, id_at, text_at = np.array(ratios), docs.columns.index("doc_id"), docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for doc_id, text in zip(batch.column(id_at).to_pylist(), batch.column(text_at)):
                uniform = (xxhash.xxh3_64_intdigest(str(doc_id), seed) + 0.5) / 2**64
                keys.append(float(weights[ngram_buckets(text.as_py())].sum() - np.log(-np.log(min(uniform, 1 - 1e-16)))))
            yield batch.append_column(name, pa.array(keys, pa.float64()))

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest value of a one-column table; the smallest if it has fewer rows.

    Counts values in a thousand equal ranges, again and again within the range
    that holds the k-th, so at most a few thousand rows reach the driver."""
    x = F.col(values.columns[0])
    low, high = values.agg(F.min(x), F.max(x)).first()
    if low is None:
        return 0.0
    while high > low:
        width = (high - low) / 1000
        counts = sorted(values.where(x.between(low, high)).groupBy(F.least(F.floor((x - low) / width), F.lit(999)).alias("range")).agg(F.count("*").alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).collect(), key=lambda r: -r.range)
        for r in counts:
            if k <= r.n:
                break
            k -= r.n
        if (r.low, r.high) == (low, high):
            break
        low, high = r.low, r.high
    return low


def resample(docs: DataFrame, target_ids: list[int], keep: int | None = None, target_kept: float = 0.995, name: str = "sampling_key") -> tuple[DataFrame, float]:
    """``docs`` with their keys in column ``name``, and the key from which on
    documents are drawn.

    ``keep`` documents are drawn, with ties at the cut all kept.  Without it, as
    many are drawn as keep the share ``target_kept`` of good documents.  Every
    third target document is left out of the target model to measure that share,
    as the model favours the documents it was counted on.  Without target
    documents every document is drawn."""
    fitted = target_ids if keep is not None else [i for n, i in enumerate(target_ids) if n % 3 != 2]
    scored = materialize(resampling_keys(docs, log_ratios(docs, fitted), name=name), "quality_keys")
    if keep is not None:
        return scored, kth_largest(scored.select(name), keep)
    ids = docs.sparkSession.createDataFrame([(i,) for i in target_ids[2::3]], "doc_id long")
    known = materialize(scored.select("doc_id", name).join(F.broadcast(ids), "doc_id", "left_semi").select(name), "target_keys")
    count = known.count()
    return scored, kth_largest(known, math.ceil(target_kept * count)) if count else -math.inf


def drop_low_quality(docs: DataFrame, target_ids: list[int]) -> DataFrame:
    """The documents that resampling draws, with the columns of ``docs``."""
    name = "key"
    while name in docs.columns:
        name += "_"
    scored, least = resample(docs, target_ids, name=name)
    return scored.where(F.col(name) >= F.lit(least)).drop(name)


def good_documents(labels: DataFrame, rows: int = TARGET_ROWS) -> list[int]:
    """Ids of at most ``rows`` documents labelled good, chosen by a hash of the id."""
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    return [r.doc_id for r in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]


def quality_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's resampling key and whether the quality filter keeps it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored, least = resample(docs, good_documents(read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", "sampling_key", (F.col("sampling_key") >= F.lit(least)).alias("selected"))
