"""Document fingerprints from closed syncmers.

A stretch of ``K`` characters is an anchor if the smallest of its inner
stretches of ``S`` characters (by hash) lies at one of its ends.  Whether a
stretch is chosen depends on nothing outside it, so an edit moves no anchor
elsewhere in the text, and shared passages keep shared anchors.  A text too short
to have one is anchored by its smallest stretch.  ``document_anchors`` gives all
anchors with their positions.  A document's fingerprint is the sorted list of its smallest distinct anchor hashes, from
which the likeness (Jaccard) of two documents' anchor sets can be estimated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import mix
from dinerflow.session import materialize, read_table

K, S, SKETCH = 12, 4, 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the anchors of a text, given as code points.

    A text shorter than ``K`` has none."""
    count = len(points) - K + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    wide = points.astype(np.uint64)
    inner = wide[: len(wide) - S + 1].copy()
    for i in range(1, S):
        inner = inner * _STEP + wide[i : len(wide) - S + 1 + i]
    inner = mix(inner)
    span = K - S + 1
    least, width = inner, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((inner[:count] == least) | (inner[K - S :] == least))
    whole = inner[at]
    for i in range(S, K, S):
        whole = whole * _STEP + inner[at + i]
    return at, (mix(whole) >> np.uint64(32)).astype(np.uint32)


def smallest_stretch(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The one anchor of a text that has no syncmer, which is fewer than 2 * ``K``
    characters long: its stretch of ``K`` characters, or all of it, with the smallest
    hash.  An empty text has none."""
    size = min(K, len(points))
    hashes = np.array([xxhash.xxh32_intdigest(points[i : i + size].tobytes()) for i in range(len(points) - size + 1) if size], np.uint32)
    at = hashes.argsort(kind="stable")[:1]
    return at, hashes[at]


def sketch(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The smallest of a text's anchor hashes, counting an anchor's second, third
    and later occurrences as anchors of their own."""
    if not len(hashes):
        hashes = smallest_stretch(points)[1]
    ordered = np.sort(hashes).astype(np.uint64)
    first = np.searchsorted(ordered, ordered)
    occurrence = (np.arange(len(ordered)) - first).astype(np.uint64)
    return np.unique(((ordered + occurrence * _STEP) * _STEP) >> np.uint64(32))[:SKETCH].astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two anchor sets; 1 for two empty texts."""
    union = np.union1d(a, b)
    if len(a) == SKETCH or len(b) == SKETCH:
        union = union[:SKETCH]
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


class _Document:
    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.points = code_points(self.text)
        self.at, self.hashes = anchors(self.points)
        self.sketch = sketch(self.hashes, self.points)

    def compared(self, following: "_Document") -> tuple:
        """The fingerprint of this text and of its edited form, whose last quarter
        is replaced by the start of the ``following`` text.  Only the anchors near
        the edit are computed again."""
        cut = len(self.points) - len(self.points) // 4
        taken = following.text[: len(self.points) // 4]
        edited = self.text[:cut] + taken
        start = max(0, cut - K + 1)
        tail = np.concatenate([self.points[start:cut], code_points(taken)])
        hashes = np.concatenate([self.hashes[self.at < start], anchors(tail)[1]])
        changed = sketch(hashes, np.concatenate([self.points[:cut], tail[cut - start :]]))
        return (self.doc_id, len(self.points), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), _hex(self.sketch), _hex(changed), likeness(self.sketch, changed), likeness(self.sketch, following.sketch))


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_EDGES = ", part int, side string, text string"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int32()), ("side", pa.string()), ("text", pa.string())])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_ARROW)
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, _ARROW.types)], schema=_ARROW)


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted partition with the next one.  The first
    and the last document are also passed on with their texts, because their
    neighbours lie in other partitions."""
    part, previous = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            current = _Document(doc_id, text.as_py())
            if previous is None:
                rows.append((doc_id, *[None] * 6, part, "first", current.text))
            else:
                rows.append((*previous.compared(current), part, None, None))
            previous = current
        yield _table(rows)
    if previous is not None:
        yield _table([(previous.doc_id, *[None] * 6, part, "last", previous.text)])


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _table([(*_Document(r["doc_id"], r["text"]).compared(_Document(None, r["following"])), None, None, None) for r in batch.to_pylist()])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (``doc_id``, ``text``) and its edited form.

    In ascending ``doc_id`` order (nulls first, equal ids by text), a document's
    edited form has its last quarter replaced by the start of the next document;
    the last document is followed by the first.  Returns one row per input row:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Equal texts have equal fingerprints, an empty
    text has the empty fingerprint.

    The table is range-partitioned by ``doc_id`` and each partition read in
    order.  Only the first and last text of each partition are joined across
    partitions."""
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    done = materialize(ordered.mapInArrow(_compare_sorted, _RESULT + _EDGES), "fingerprints")
    columns = [c.split()[0] for c in _RESULT.split(", ")]
    inner = done.where("side is null").select(*columns)
    parts = sorted(r.part for r in done.where("side = 'first'").select("part").collect())  # one number per partition
    if not parts:
        return inner
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    last = done.where("side = 'last'").select("doc_id", "text", "part").join(following, "part")
    first = done.where("side = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    edges = last.join(first, "next").select("doc_id", "text", "following").mapInArrow(_compare_edges, _RESULT + _EDGES)
    return inner.unionByName(edges.select(*columns))


def document_anchors(docs: DataFrame) -> DataFrame:
    """All anchors of every document (``doc_id``, ``text``), in order: ``doc_id``,
    ``positions`` (code points) and ``hashes``.  Passages that two texts share have
    the same hashes at the same distances.  An empty or null text has no anchors."""
    schema = pa.schema([("doc_id", pa.int64()), ("positions", pa.list_(pa.int64())), ("hashes", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                points = code_points(text.as_py() or "")
                at, hashes = anchors(points)
                if not len(at):
                    at, hashes = smallest_stretch(points)
                yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([at], schema.types[1]), pa.array([hashes.astype(np.int64)], schema.types[2])], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, positions array<long>, hashes array<long>")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and the next document."""
    return fingerprint_documents(read_table(spark, base_dir, "documents"))
