"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the mean of the embeddings of four hash buckets: the word
itself and its first three, four and five letters, so inflected forms share
what was learned.  Filters of several widths slide over the words, the largest
response of each filter over the whole text is kept, and a logistic layer turns
these into a score.  Training runs in numpy on a bounded sample of labelled
documents.  Languages, told apart by their function words, get thresholds of
their own, and scores are shifted so that the threshold is ``THRESHOLD`` in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import Memo
from dinerflow.session import read_table

BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 12, (1, 2, 3), 6
THRESHOLD = 0.3
#: Labelled documents of each class that the classifier is fitted on, at most.
ROWS_PER_CLASS = 3_000

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on with as are this be by from at",
    "de": "der die und das ist nicht ein eine mit von den zu auf sich im auch für",
    "fr": "le les des et est que une dans qui pour au du sur pas avec par",
    "es": "el los las que y se del con por una su para como más lo",
}
_LANGUAGES = {word: i for i, words in enumerate(FUNCTION_WORDS.values(), 1) for word in words.split()}


def _entry(run: str) -> bytes:
    word = "".join(filter(str.isalnum, run.lower()))
    if not word:
        return b""
    parts = (word, word[:3] + "-", word[:4] + "-", word[:5] + "-")
    return np.array([*(xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts), _LANGUAGES.get(word, 0)], np.int32).tobytes()


_ENTRIES = Memo(_entry)


def word_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """Four buckets for every word, and the text's language (0: not known)."""
    rows = np.frombuffer(b"".join(map(_ENTRIES.__getitem__, (text or "").split())), np.int32).reshape(-1, 5)
    counts = np.bincount(rows[:, 4], minlength=len(FUNCTION_WORDS) + 1)
    counts[0] = 0
    return rows[:, :4], int(counts.argmax())


@dataclass
class TextClassifier:
    """Embeddings, filters (one array of shape width, size, filters per width),
    their offsets, the output layer, and a shift of the logit per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    output: np.ndarray
    bias: float
    shifts: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """Per width, each bucket's part in each filter's response at each place.

        With them a response is a sum of looked-up rows, without any product."""
        return [np.stack([self.embeddings @ place / 4 for place in f]).astype(np.float32) for f in self.filters]

    def logit(self, buckets: np.ndarray, tables: list[np.ndarray]) -> float:
        pooled = []
        for table, offset in zip(tables, self.offsets):
            count = len(buckets) - len(table) + 1
            if count < 1:
                pooled.append(np.zeros(len(offset)))
                continue
            total = np.zeros((count, len(offset)), np.float32)
            for place, rows in enumerate(table):
                for column in buckets.T:
                    total += rows.take(column[place : place + count], axis=0)
            pooled.append(np.maximum(total.max(axis=0) + offset, 0))
        return float(np.concatenate(pooled) @ self.output + self.bias)

    def score(self, buckets: np.ndarray, language: int, tables: list[np.ndarray]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(buckets, tables) + self.shifts[language], -30, 30))))


def _first_guess(texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> TextClassifier:
    """Small random weights, but the first dimension of every bucket holds how much
    likelier it is in toxic documents, and the first filters look at it."""
    seen = np.full((2, BUCKETS), 1.0)
    for buckets, label in zip(texts, toxic):
        seen[int(label), np.unique(buckets)] += 1
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE))
    embeddings[:, 0] = np.log(seen[1] / (toxic.sum() + 2)) - np.log(seen[0] / ((1 - toxic).sum() + 2))
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] = 1 / len(f)
    return TextClassifier(embeddings, filters, [np.zeros(FILTERS) for _ in WIDTHS], np.full(len(WIDTHS) * FILTERS, 0.1), -1.0, np.zeros(len(FUNCTION_WORDS) + 1))


def train(texts: list[np.ndarray], toxic: np.ndarray, languages: np.ndarray, epochs: int = 3, rate: float = 0.05, seed: int = 0) -> TextClassifier:
    """Fit the classifier by stochastic gradient steps, one document at a time.

    Only the words under each filter's largest response get a gradient.  Every
    fifth document is left out and sets the thresholds."""
    rng = np.random.default_rng(seed)
    checked = np.arange(len(texts)) % 5 == 4
    learned = [i for i in np.flatnonzero(~checked) if len(texts[i])]
    model = _first_guess([texts[i] for i in learned], toxic[learned], rng)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(learned):
            buckets, hits, pooled = texts[i], [], []
            vectors = model.embeddings[buckets].mean(axis=1)
            for f, offset in zip(model.filters, model.offsets):
                count = len(vectors) - len(f) + 1
                if count < 1:
                    hits.append(None)
                    pooled.append(np.zeros(FILTERS))
                    continue
                response = sum(vectors[p : p + count] @ f[p] for p in range(len(f))) + offset
                best = response.argmax(axis=0)
                hits.append(best)
                pooled.append(np.maximum(response[best, np.arange(FILTERS)], 0))
            flat = np.concatenate(pooled)
            error = 1 / (1 + np.exp(-np.clip(flat @ model.output + model.bias, -30, 30))) - toxic[i]
            back = (error * model.output).reshape(len(WIDTHS), FILTERS) * (flat.reshape(len(WIDTHS), FILTERS) > 0)
            model.output -= step * (error * flat + 1e-4 * model.output)
            model.bias -= step * error
            for f, offset, best, slope in zip(model.filters, model.offsets, hits, back):
                if best is None:
                    continue
                offset -= step * slope
                for p in range(len(f)):
                    under = best + p
                    change = (slope[:, None] * f[p].T) / 4
                    f[p] -= step * (vectors[under].T * slope)
                    np.add.at(model.embeddings, buckets[under], -step * change[:, None, :])
    tables = model.tables()
    logits = np.array([model.logit(t, tables) for t in texts])
    model.shifts = _shifts(logits[checked], toxic[checked], languages[checked])
    return model


def _shifts(logits: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Per language, what to add to a logit so that its best threshold becomes
    ``THRESHOLD``.  Languages with fewer than ten documents of a class use all."""

    def best(own: np.ndarray) -> float:
        scores, labels = logits[own], toxic[own]
        if not 0 < labels.sum() < len(labels):
            return 0.0
        order = np.argsort(scores)
        ordered, hits = scores[order], labels[order]
        missed = np.concatenate([[0], np.cumsum(hits)]) / hits.sum()
        kept = np.concatenate([[0], np.cumsum(1 - hits)]) / (1 - hits).sum()
        gain = kept - missed
        top = np.flatnonzero(gain == gain.max())
        at = int(top[len(top) // 2])
        low, high = ordered[max(0, at - 1)], ordered[min(at, len(ordered) - 1)]
        return float((low + high) / 2)

    everywhere = best(np.ones(len(logits), bool))
    cuts = [everywhere]
    for language in range(1, len(FUNCTION_WORDS) + 1):
        own = languages == language
        enough = min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 10
        cuts.append(best(own) if enough else everywhere)
    return np.log(THRESHOLD / (1 - THRESHOLD)) - np.array(cuts)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Word buckets, labels and languages of at most ``rows_per_class`` documents
    of each class, chosen by a hash of ``doc_id``."""
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    chosen = known.where("toxic = 1").orderBy(*order).limit(rows_per_class).union(known.where("toxic = 0").orderBy(*order).limit(rows_per_class))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, int(t), *word_buckets(x.as_py())) for i, t, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2].astype(np.uint16).tobytes() for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.int32())], names=["doc_id", "toxic", "buckets", "language"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    rows = sorted(texts.mapInArrow(hashed, "doc_id long, toxic int, buckets binary, language int").collect(), key=lambda r: (xxhash.xxh3_64_intdigest(str(r.doc_id)), r.buckets))
    return [np.frombuffer(r.buckets, np.uint16).reshape(-1, 4).astype(np.int32) for r in rows], np.array([r.toxic for r in rows], float), np.array([r.language for r in rows], int)


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; at least ``THRESHOLD`` means toxic) of every
    document (``doc_id``, ``text``).  Empty and null texts are scored as no words."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables()))  # a few MB, whatever the data

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tables = shared.value
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([own.score(*word_buckets(t.as_py()), tables) for t in batch.column(1)], pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never saw the
    held-out documents' labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train(*labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
