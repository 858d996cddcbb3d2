"""Remove passages that repeat across a corpus, to the byte.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts earlier.
Such a string need not be looked for at every byte.  The smallest run of ``INNER``
bytes in it (by hash) is its anchor, wherever the string occurs, so only the suffixes
that start at anchors go into a suffix array: one in about 36 bytes.  It is sorted by
the hash of the anchor, then by that of the whole stretch around it (all strings that
have this anchor), then by place.  Neighbours tell what repeats:

* equal stretches: the later one repeats with all its strings;
* equal anchors in differing stretches, as where a copied passage ends: their texts
  are compared string by string.

The arrays form a logarithmic index family.  Each batch of documents gets its array,
which is scanned in one sorted pass together with all levels there are; levels of equal
size are merged into one of twice the size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.llm.words import mix
from dinerflow.session import job_dir, materialize, read_table

LENGTH, INNER = 100, 20
#: Bytes of a text worked on at once, which bounds a task's memory.
BLOCK = 1 << 21
#: A span is one number: which text of its place, its first string, and how many strings.
_COPY, _START = 48, 7
PLAIN, REPEATED, COMPARED = 0, 1, 2

_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(BLOCK + LENGTH, base, np.uint64))])


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of ``data`` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _DOWN[start])


def anchored(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of a text: hash of the anchor, hash of the stretch, its first string
    and its number of strings."""
    found = [_anchored(data[i : i + BLOCK + LENGTH - 1], i) for i in range(0, max(1, len(data) - LENGTH + 1), BLOCK)]
    return tuple(map(np.concatenate, zip(*found)))


def _anchored(data: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    sums, at = prefix_hashes(data), np.arange(len(data) - INNER + 1)
    inner = stretch_hashes(sums, at, at + INNER)
    # The smallest hash, then the leftmost place, of every LENGTH - INNER + 1 in a row.
    least, width, span = (inner >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1, LENGTH - INNER + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    size = np.diff(first, append=count)
    place = (anchor[first] - first).astype(np.uint64) << np.uint64(32) | size.astype(np.uint64)
    whole = mix(stretch_hashes(sums, first, first + size + LENGTH - 1) + place * np.uint64(_STEP))
    return inner[anchor[first]].view(np.int64), whole.view(np.int64), first + offset, size


def _first_of_each(key: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each stretch of a text is the first one like it there."""
    order = np.lexsort((np.arange(len(key)), whole, key))
    first = np.ones(len(key), bool)
    first[order[1:]] = (np.diff(key[order]) != 0) | (np.diff(whole[order]) != 0)
    return first


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8)


def _table(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns.values()], names=list(columns))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(np.empty(0, np.int64),) * 4]
        for place, copy, data in zip(batch.column("place").to_pylist(), batch.column("copy").to_pylist(), batch.column("data")):
            key, whole, start, size = anchored(_bytes(data))
            own = _first_of_each(key, whole)  # the others are seen again when the text is cut
            rows.append((key[own], whole[own], np.full(own.sum(), place), (copy << _COPY) | (start[own] << _START) | size[own]))
        yield _table(dict(zip(("key", "whole", "place", "span"), map(np.concatenate, zip(*rows)))))


def _scan(keep_all: bool):
    """Mark the rows of a sorted suffix array by comparing neighbours.

    The first and the last stretch of a partition may have their like in another one,
    so they are always compared by text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, seen = ("key", "whole", "place", "span", "level"), None, False
        for batch in batches:
            rows = [batch.column(n).to_numpy() for n in names]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held[0], rows)]
            if not len(rows[0]):
                continue
            key, whole = rows[:2]
            new = np.ones(len(key), bool)
            new[1:] = (np.diff(key) != 0) | (np.diff(whole) != 0)
            first = np.flatnonzero(new)
            alike = key[first[1:]] == key[first[:-1]]
            mark = np.full(len(key), REPEATED, np.int64)
            mark[first] = np.where(np.append(alike, False) | np.insert(alike, 0, held[1] if held else not seen), COMPARED, PLAIN)
            seen, last = True, first[-1]
            held = [r[last : last + 1] for r in rows], bool(mark[last] == COMPARED)
            done = np.arange(len(key)) != last
            done &= keep_all | (mark != PLAIN)
            yield _table(dict(zip((*names, "mark"), (r[done] for r in (*rows, mark)))))
        if held is not None:
            yield _table(dict(zip((*names, "mark"), (*held[0], np.array([COMPARED])))))

    return scan


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the stretches to compare."""
    for batch in batches:
        for place, copy, data, keys, spans in zip(*(batch.column(n) for n in ("place", "copy", "data", "keys", "spans"))):
            text, spans, keys = data.as_buffer(), spans.values.to_numpy(), keys.values.to_numpy()
            own = spans >> _COPY == copy.as_py()
            starts, sizes = (spans[own] & ((1 << _COPY) - 1)) >> _START, spans[own] & ((1 << _START) - 1)
            cut = [text.slice(s, n + LENGTH - 1).to_pybytes() for s, n in zip(starts.tolist(), sizes.tolist())]
            yield pa.record_batch([pa.array(keys[own]), pa.array(np.full(own.sum(), place.as_py())), pa.array(spans[own]), pa.array(cut, pa.binary())], names=["key", "place", "span", "stretch"])


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches with equal anchors, sorted by anchor and place, string by string.

    Gives the spans of strings that occur before, with hash 0.  Stretches of the first
    and last anchor of a batch may go on elsewhere: each of their strings that is new
    here is passed on with its hash."""
    for batch in batches:
        key, place, span = (batch.column(n).to_numpy() for n in ("key", "place", "span"))
        data = np.frombuffer(b"".join(batch.column("stretch").to_pylist()), np.uint8)
        rows = [(np.empty(0, np.int64),) * 3]
        size = span & ((1 << _START) - 1)
        ends = (size + LENGTH - 1).cumsum()
        cuts = _whole_keys(key, ends)
        for low, high in zip(cuts, cuts[1:]):
            begin = ends[low] - size[low] - LENGTH + 1
            sums = prefix_hashes(data[begin : ends[high - 1]])
            row = np.repeat(np.arange(low, high), size[low:high])
            within = np.arange(len(row)) - np.repeat(size[low:high].cumsum() - size[low:high], size[low:high])
            at = (ends - size - LENGTH + 1 - begin)[row] + within
            strings = mix(stretch_hashes(sums, at, at + LENGTH) + key[row].view(np.uint64)).view(np.int64)
            _, first = np.unique(strings, return_index=True)
            repeated = np.ones(len(row), bool)
            repeated[first] = False
            string_span = ((span[row] >> _START) + within << _START) | 1
            is_open = ~repeated & ((key[row] == key[low]) | (key[row] == key[high - 1]))
            rows.append((np.zeros(repeated.sum(), np.int64), place[row[repeated]], string_span[repeated]))
            rows.append((strings[is_open], place[row[is_open]], string_span[is_open]))
        yield _table(dict(zip(("string", "place", "span"), map(np.concatenate, zip(*rows)))))


def _whole_keys(key: np.ndarray, ends: np.ndarray) -> list[int]:
    """Row numbers that cut a batch into parts of at most ``BLOCK`` bytes."""
    cuts = [0]
    while cuts[-1] < len(key):
        begin = ends[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, begin + BLOCK, "right"))))
    return cuts


def _store(docs: DataFrame) -> DataFrame:
    """The texts as bytes, bucketed by ``place`` so that later joins don't move them.

    ``place`` orders documents by id, those without one first.  Texts of one place are
    told apart by ``copy``, in order of their bytes; equal ones share it (``again`` > 0)."""
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    unnamed = F.lit(-(1 << 63)) + F.pmod(F.xxhash64("data"), F.lit(1 << 40))
    rows = docs.select(F.col("doc_id").cast("long"), data.alias("data")).withColumn("place", F.coalesce("doc_id", unnamed))
    order = Window.partitionBy("place").orderBy("data")
    placed = rows.repartition(buckets, "place").withColumns({"copy": F.dense_rank().over(order) - 1, "again": F.row_number().over(order) - F.rank().over(order)})
    path = job_dir(spark, "_intermediate/texts")
    placed.write.bucketBy(buckets, "place").sortBy("place").option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def repeated_spans(store: DataFrame, batches: int) -> DataFrame:
    """``place, span`` of all strings that occur before, except those within a text."""
    shares = [i / batches for i in range(1, batches)]
    cuts = [None, *sorted(set(store.approxQuantile("place", shares, 0.01))), None] if shares else [None, None]
    levels: list[tuple[int, DataFrame]] = []
    marked = []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        inside = F.lit(True) if low is None else F.col("place") > int(low)
        inside = inside if high is None else inside & (F.col("place") <= int(high))
        texts = store.where((F.col("again") == 0) & inside).select("place", "copy", "data")
        fresh = texts.mapInArrow(_suffixes, "key long, whole long, place long, span long").withColumn("level", F.lit(number).cast("long"))
        order = ["key", "whole", "place", "span"]
        merged = reduce(DataFrame.unionByName, [fresh, *(rows for _, rows in levels)]).repartitionByRange(*order).sortWithinPartitions(*order)
        last = high is None
        scanned = materialize(merged.mapInArrow(_scan(not last), "key long, whole long, place long, span long, level long, mark long"), "suffix_array")
        marked.append(scanned.where(F.col("mark") != PLAIN).select("key", "place", "span", "mark"))
        size = 1
        while levels and levels[-1][0] == size:
            size += levels.pop()[0]
        own = scanned.where((F.col("mark") != REPEATED) & (F.col("level") > number - size))
        levels.append((size, own.drop("mark")))
    found = reduce(DataFrame.unionByName, marked)
    stretches = found.where(F.col("mark") == COMPARED).groupBy("place").agg(F.collect_set(F.struct("key", "span")).alias("s"))
    stretches = stretches.select("place", F.col("s.key").alias("keys"), F.col("s.span").alias("spans"))
    texts = store.where("again = 0").join(stretches.hint("merge"), "place").select("place", "copy", "data", "keys", "spans")
    compared = texts.mapInArrow(_cut_stretches, "key long, place long, span long, stretch binary").repartitionByRange("key", "place", "span").sortWithinPartitions("key", "place", "span")
    strings = materialize(compared.mapInArrow(_compare_strings, "string long, place long, span long"), "compared_strings")
    unsettled = strings.where("string != 0")
    earliest = materialize(unsettled.groupBy("string").agg(F.min(F.struct("place", "span")).alias("first"), F.count("*").alias("n")).where("n > 1"), "first_strings")
    later = unsettled.join(earliest, "string").where(F.struct("place", "span") > F.col("first")).select("place", "span")
    return found.where(F.col("mark") == REPEATED).select("place", "span").unionByName(strings.where("string = 0").select("place", "span")).unionByName(later)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes that repeated strings cover."""
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            kept, sizes, removed = [], [], []
            for copy, value, spans in zip(part.column("copy").to_pylist(), part.column("data"), part.column("spans")):
                data = _bytes(value)
                key, whole, start, size = anchored(data)
                again = ~_first_of_each(key, whole)
                own = spans.values.to_numpy() if spans.is_valid else np.empty(0, np.int64)
                own = own[own >> _COPY == copy]
                starts = np.concatenate([start[again], (own & ((1 << _COPY) - 1)) >> _START])
                ends = starts + np.concatenate([size[again], own & ((1 << _START) - 1)]) + LENGTH - 1
                change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
                covered = change.cumsum()[: len(data)] > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                kept.append(data[~covered].tobytes())
                sizes.append(len(data))
                removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], names=["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Remove from every document (``doc_id``, ``text``) the bytes of its UTF-8 form that
    lie in a string of ``LENGTH`` bytes which also starts earlier: in a document with a
    smaller ``doc_id``, or before in the same one.

    Returns one row per document: ``doc_id``, ``n_bytes``, the ``kept`` bytes, and the
    ``removed`` stretches (``start``, ``end``, end exclusive).  Null texts are empty.
    Documents without an id come first.  Different texts of the same id follow each other
    in order of their bytes; equal ones count as one document, and each row gets its result.

    ``batches`` is the number of parts, in order of ``doc_id``, that are added to the
    index one after the other; the result doesn't depend on it."""
    store = _store(docs)
    spans = repeated_spans(store, batches).groupBy("place").agg(F.collect_list("span").alias("spans"))
    texts = store.join(spans.hint("merge"), "place", "left").select("doc_id", "copy", "data", "spans")
    return texts.mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
