"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its runs of five words, weighted by how often they
occur in it (TF) and how rare they are in the corpus (IDF).  Improved consistent
weighted sampling picks one of them per hash function, such that two documents
agree on a pick with the probability of their weighted Jaccard similarity.
Picks are combined into bands.  Documents that share a band are compared exactly.

Equal texts are one node from the start.  In every band the text that shares
most bands with others is the centre, and the others are compared with it alone,
so a group of copies costs one comparison per copy and not one per pair.  Where
some turn out unlike the centre, a small group is then compared in full, within
one task.  In a large group, such as texts that share a common passage, those left
over are matched by their leading shingles, rarest first, that hold just over 20% of
a text's weight: two texts that are 80% alike always have one of these in common.
Those with one that is frequent meet once around their centre, two parts at a time.
Texts that are like the centre go with them if they can be like one left over: one
minus the similarity is a metric, so the similarities to the centre rule out most.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import mix, shingle_hashes, word_hashes
from dinerflow.operators.graph import connected_components
from dinerflow.session import materialize, read_table

SIMILARITY = 0.8
#: Picks in a band.
ROWS = 4
#: Hash functions applied to a text at once, which bounds a task's memory.
FUNCTIONS = 1 << 10
#: Chance that two texts of the least similarity share no band.
MISSED = 0.002
#: Shingles are counted by hash bucket; a bucket's share of rare ones is taken off.
IDF_BUCKETS = 1 << 13
#: Texts that one task compares with a centre, on average.
GROUP = 500
#: Groups of up to so many texts are compared in full at once.
SMALL_GROUP = 64
#: Texts around one centre are dealt over parts of about so many; two parts meet in a task.
PART = 250
#: Hash values in the broadcast list that keeps texts without any partner out of
#: the shuffle: at most 16 MB.
FILTER_VALUES = 1 << 20


def _draws(seed: int = 7) -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme by 14 hash bits: the Gamma(2, 1)
    variables r and c (as 1/r, r and ln c - r) and the uniform b."""
    rng = np.random.default_rng(seed)
    r, c, b = rng.gamma(2, 1, 1 << 14), rng.gamma(2, 1, 1 << 14), rng.random(1 << 14)
    return tuple(x.astype(np.float32) for x in (1 / r, r, np.log(c) - r, b))


_INVERSE, _R, _LOG_C, _B = _draws()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingle hashes in ascending order, and their weights."""
    hashes, counts = np.unique(shingle_hashes(word_hashes(text)), return_counts=True)
    return hashes, (counts * idf[hashes % np.uint64(IDF_BUCKETS)]).astype(np.float32)


def hash_functions(least: float = SIMILARITY) -> np.ndarray:
    """Multipliers of the hash functions, one row per band.  There are as many bands as
    ``MISSED`` asks for."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - least**ROWS)) if least < 1 else 1
    return np.random.default_rng(11).integers(1 << 62, 1 << 63, (bands, ROWS), np.uint64) | np.uint64(1)


def band_codes(hashes: np.ndarray, weights: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """One 64-bit code per band from the picks of all hash functions."""
    step = max(1, FUNCTIONS // functions.shape[1])
    return np.concatenate([_codes(hashes, weights, functions[i : i + step], i) for i in range(0, len(functions), step)])


def _codes(hashes: np.ndarray, weights: np.ndarray, functions: np.ndarray, first: int) -> np.ndarray:
    multipliers = functions.reshape(-1, 1)
    logs = np.log(weights)
    every = np.arange(len(multipliers))
    best, picked, level = np.full(len(every), np.inf, np.float32), np.zeros(len(every), np.uint64), np.zeros(len(every), np.int64)
    for start in range(0, len(hashes), 256):
        part = hashes[start : start + 256]
        at = ((part * multipliers) >> np.uint64(50)).view(np.int64)
        r, b = _R.take(at), _B.take(at)
        t = np.floor(_INVERSE.take(at) * logs[start : start + 256] + b)
        value = _LOG_C.take(at) - r * (t - b)
        least = value.argmin(axis=1)
        found = value[every, least]
        better = found < best
        best = np.where(better, found, best)
        picked = np.where(better, part[least], picked)
        level = np.where(better, t[every, least].astype(np.int64), level)
    picks = mix(picked + level.astype(np.uint64) * _STEP).reshape(functions.shape)
    codes = np.arange(first, first + len(functions)).astype(np.uint64)
    for row in range(functions.shape[1]):
        codes = codes * _STEP + picks[:, row]
    return mix(codes).astype(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted shingle sets."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum(dtype=np.float64))
    total = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 0.0


def alike_across(texts: list[tuple[np.ndarray, np.ndarray]], components: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``texts`` that join all alike texts of different ``components``,
    which are numbered from 0 in ascending order.

    Each text is compared at once with all texts of the components before its own."""
    vocabulary = np.unique(np.concatenate([hashes for hashes, _ in texts]))
    places = np.concatenate([np.searchsorted(vocabulary, hashes).astype(np.int32) for hashes, _ in texts])
    weights = np.concatenate([w for _, w in texts])
    ends = np.cumsum([len(w) for _, w in texts])
    totals = np.array([w.sum(dtype=np.float64) for _, w in texts])
    own, joined = np.zeros(len(vocabulary), np.float32), np.arange(components[-1] + 1)
    for i, first in enumerate(np.searchsorted(components, components).tolist()):
        if first and totals[i]:
            mine = slice(ends[i - 1], ends[i])
            own[places[mine]] = weights[mine]
            shared = np.append(0, np.minimum(own[places[: ends[first - 1]]], weights[: ends[first - 1]]).cumsum(dtype=np.float64))[ends[:first]]
            own[places[mine]] = 0
            shared = np.diff(shared, prepend=0)
            for other in np.flatnonzero(shared >= least * (totals[:first] + totals[i] - shared)).tolist():
                a, b = joined[components[other]], joined[components[i]]
                if a != b:
                    joined[joined == b] = a
                    yield other, i


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """IDF by hash bucket, over all documents: ``1 + ln(2 N / (N + df))``.

    The corpus itself is the pseudo-count.  Otherwise the shingles of a large
    group of near copies, frequent because of the group, would count so little
    beside each copy's own edits that the copies no longer looked alike."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(IDF_BUCKETS, np.int64), 0
        for batch in batches:
            own = [np.unique(shingle_hashes(word_hashes(t.as_py()))) for t in batch.column(0)]
            rows += len(own)
            if own:
                seen += np.bincount((np.concatenate(own) % np.uint64(IDF_BUCKETS)).astype(np.int64), minlength=IDF_BUCKETS)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], rows))], names=["bucket", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(IDF_BUCKETS + 1, np.int64)
    frequency[counts["bucket"].to_numpy()] = counts["n"].to_numpy()  # the number of texts comes last, as bucket -1
    rows, frequency = max(1, int(frequency[-1])), frequency[:-1]
    frequency = np.clip(frequency - np.median(frequency), 0, rows)
    return (1 + np.log(2 * rows / (rows + frequency))).astype(np.float32)


def _signatures(docs: DataFrame, idf: np.ndarray, functions: np.ndarray) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the text, equal for equal texts) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, bands = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                hashes, weights = weighted_shingles(text, idf)
                nodes.append(hashlib.md5(text.encode("utf-8", "surrogatepass")).hexdigest())
                bands.append(band_codes(hashes, weights, functions) if len(hashes) else [])
            yield pa.record_batch([batch.column(0), pa.array(nodes, pa.string()), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, node string, bands array<long>")


def _compared(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Pairs of ``centre`` and ``node`` with their ``similarity``.

    The texts around one centre are dealt over as many tasks as their number
    asks for, each with a copy of the centre's text, which is read first."""
    sizes = materialize(pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("shares")), "copy_centres")
    members = pairs.join(sizes, "centre").select("centre", "node", F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share"), F.lit(1).alias("turn"))
    centres = sizes.select("centre", F.col("centre").alias("node"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(0).alias("turn"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch in batches:
            found = []
            for name, node, turn, text in zip(*(batch.column(c).to_pylist() for c in ("centre", "node", "turn", "text"))):
                shingles = weighted_shingles(text, idf)
                if turn == 0:
                    centre, own = name, shingles
                elif name == centre:
                    found.append((name, node, similarity(own, shingles)))
            columns = zip(*found) if found else [[]] * 3
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], names=["centre", "node", "similarity"])

    dealt = members.unionByName(centres).join(texts, "node").select("centre", "share", "turn", "node", "text").repartition("centre", "share").sortWithinPartitions("centre", "share", "turn")
    return dealt.mapInArrow(compare, "centre string, node string, similarity double")


def _linked_in_groups(members: DataFrame, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Links (``src``, ``dst``) that join all alike texts of each group.

    ``members`` has a row per ``group`` and ``node``, with the ``component`` that earlier
    links have put it in.  Texts that are joined already aren't compared.  The number of
    tasks is fixed, since the comparisons take long however few bytes the texts have."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["component", "node"])
        nodes, components = group["node"].to_list(), group["component"].to_numpy()
        found = alike_across([weighted_shingles(text, idf) for text in group["text"]], np.unique(components, return_inverse=True)[1], least)
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["src", "dst"])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.join(texts.select("node", "text"), "node").repartition(tasks, "group").groupBy("group").applyInPandas(link, "src string, dst string")


def leading_shingles(hashes: np.ndarray, weights: np.ndarray, idf: np.ndarray, least: float) -> np.ndarray:
    """The rarest shingles of a text that hold just over ``1 - least`` of its weight.

    Texts that are ``least`` alike share at least that part of each one's weight.  The
    rarest shingle they share thus comes before the rest is used up, in both of them."""
    order = np.lexsort((hashes, -idf[hashes % np.uint64(IDF_BUCKETS)]))
    before = weights[order].cumsum(dtype=np.float64) - weights[order]
    return hashes[order[before <= (1 - least + 1e-5) * weights.sum(dtype=np.float64)]]


def _linked_by_leading_shingles(texts: DataFrame, around: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Links (``src``, ``dst``) that join all alike ``texts`` (``node``, ``text`` and the
    ``component`` that earlier links have put it in).

    Texts meet where they have a leading shingle in common.  Those with one that many
    texts have meet once per centre instead (see ``_dealt_around_centres``)."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [leading_shingles(*weighted_shingles(text.as_py(), idf), idf, least).view(np.int64) for text in batch.column("text")]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            columns = [batch.column("node").take(rows), batch.column("component").take(rows), pa.array(np.concatenate([np.empty(0, np.int64), *found]))]
            yield pa.record_batch(columns, names=["node", "component", "shingle"])

    leading = materialize(texts.select("node", "component", "text").mapInArrow(lead, "node string, component string, shingle long"), "leading_shingles")
    apart = F.min("component") != F.max("component")
    shared = materialize(leading.groupBy("shingle").agg(F.count("*").alias("size"), apart.alias("apart")).where("apart"), "shared_shingles")
    few = leading.join(shared.where(F.col("size") <= SMALL_GROUP), "shingle").groupBy("shingle").agg(_members())
    # Texts often meet at several shingles; groups with the same smallest text are one.
    merged = few.select("members").distinct().select(F.get("members", F.lit(0))["node"].alias("group"), F.inline("members")).distinct()
    crowded = leading.join(shared.where(F.col("size") > SMALL_GROUP), "shingle", "left_semi").select("node").distinct()
    dealt = _dealt_around_centres(around.join(materialize(crowded, "crowded_shingles"), "node"))
    return _linked_in_groups(merged.unionByName(dealt), texts, idf, least)


def _dealt_around_centres(around: DataFrame) -> DataFrame:
    """Groups (``group``, ``node``, ``component``) of up to two parts of about ``PART`` texts
    each, in which every text meets all others around its centre.

    ``around`` has ``centre, node, component`` and ``joined``: whether the text is in the
    centre's component.  Those that are don't meet each other."""
    parts = [F.ceil(F.count_if(side) / PART).cast("int").alias(name) for side, name in ((F.col("joined"), "inner"), (~F.col("joined"), "outer"))]
    sizes = materialize(around.groupBy("centre").agg(*parts).where("outer > 0"), "crowd_sizes")
    number = F.when(F.col("joined"), F.pmod(F.xxhash64("node"), F.greatest("inner", F.lit(1)))).otherwise(F.col("inner") + F.pmod(F.xxhash64("node"), "outer"))
    others = F.sequence(F.when(F.col("joined"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    met = around.join(sizes, "centre").withColumns({"part": number.cast("int"), "other": F.explode(others)}).where("part != other or inner + outer = 1")
    return met.select(F.concat_ws("-", "centre", F.least("part", "other"), F.greatest("part", "other")).alias("group"), "node", "component")


def _members() -> Column:
    """The texts of a group with their components, in order."""
    return F.sort_array(F.collect_list(F.struct("node", "component"))).alias("members")


def _joined(linked: DataFrame, links: DataFrame) -> DataFrame:
    """The texts of ``linked`` (``node``, ``component``) after more ``links``."""
    known = linked.where("node != component").select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return materialize(connected_components(linked, known.unionByName(links)), "linked_texts")


def _near_the_rest(compared: DataFrame, left: DataFrame, least: float) -> DataFrame:
    """``centre`` and ``node`` of every text that was compared with the same centre as a
    text of ``left`` and can be like it.

    By the triangle inequality, two texts whose similarities to the centre differ
    by more than ``1 - least`` are not alike."""
    reach = 1 - least + 1e-6
    bounds = left.groupBy("centre").agg((F.min("similarity") - reach).alias("low"), (F.max("similarity") + reach).alias("high"))
    return compared.join(materialize(bounds, "closest_left"), "centre").where(F.col("similarity").between(F.col("low"), F.col("high"))).select("centre", "node")


def _with_a_partner(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose ``node`` isn't in ``wanted``."""
    value = F.pmod(F.xxhash64("node"), F.lit(FILTER_VALUES)).cast("int")
    return texts.join(F.broadcast(wanted.select(value.alias("value")).distinct()), value == F.col("value"), "left_semi")


def _sharing(texts: DataFrame) -> DataFrame:
    """The ``texts`` (``node``, ``id``, ``bands``) that share a band with others, with
    those bands only, and ``shared``: the size of all these bands together."""
    bands = texts.select("node", "id", F.explode("bands").alias("band"))
    sizes = materialize(bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band_sizes")
    own = bands.join(sizes, "band").groupBy("node", "id").agg(F.sum("size").alias("shared"), F.collect_list("band").alias("bands"))
    return materialize(own, "shared_texts")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents with equal texts, and those linked by texts whose weighted Jaccard
    similarity is at least ``least``, have the same ``class_id``: the smallest
    ``doc_id`` of the class.  Null and empty texts are equal, texts without
    words are alike only if equal, and repeated rows keep their number."""
    idf = inverse_document_frequency(docs)
    signed = materialize(_signatures(docs, idf, hash_functions(least)), "signatures")
    texts = materialize(signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "distinct_texts")
    sharing = _sharing(texts.select("node", F.coalesce("doc_id", F.lit(-1)).alias("id"), "bands"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.md5(text).alias("node"), text.alias("text"))
    known = _with_a_partner(known, sharing).join(sharing.select("node", "id"), ["node", "id"]).dropDuplicates(["node", "id"])
    known = materialize(known.select("node", "text"), "compared_texts")
    members = sharing.select("node", "shared", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.max(F.struct("shared", "node"))["node"].alias("centre"), F.count("*").alias("size"))
    grouped = materialize(members.join(materialize(centres, "band_centres"), "band"), "band_members")
    pairs = grouped.where("node != centre").select("centre", "node").distinct()
    compared = materialize(_compared(pairs, known, idf), "compared")
    alike = F.col("similarity") >= least
    links = compared.where(alike).select(F.col("centre").alias("src"), F.col("node").alias("dst"))
    linked = _joined(sharing.select("node", F.col("node").alias("component")).distinct(), links)
    # Only texts that no chain of links joins yet need more comparisons.
    small = grouped.where(F.col("size").between(3, SMALL_GROUP)).join(linked, "node").groupBy("band").agg(_members(), (F.min("component") != F.max("component")).alias("apart"))
    groups = small.where("apart").select("members").distinct().select(F.xxhash64("members").alias("group"), F.inline("members"))
    linked = _joined(linked, materialize(_linked_in_groups(groups, known, idf, least), "group_links"))
    crowded = grouped.where(F.col("size") > SMALL_GROUP).select("centre", "node").distinct().join(compared.where(~alike), ["centre", "node"])
    centres = linked.select(F.col("node").alias("centre"), F.col("component").alias("joined"))
    left = materialize(crowded.join(linked, "node").join(centres, "centre").where("component != joined").select("centre", "node", "similarity"), "crowded_left")
    near = _near_the_rest(compared, left, least).join(linked, "node").join(centres, "centre")
    around = materialize(near.select("centre", "node", "component", (F.col("component") == F.col("joined")).alias("joined")), "texts_around_centres")
    rest = materialize(known.join(around.select("node", "component").distinct(), "node"), "crowded_texts")
    linked = _joined(linked, materialize(_linked_by_leading_shingles(rest, around, idf, least), "leading_links"))
    component = F.coalesce("component", "node").alias("component")
    components = materialize(texts.join(linked, "node", "left").select("node", component, "doc_id"), "copy_components")
    smallest = materialize(components.groupBy("component").agg(F.min("doc_id").alias("class_id")), "copy_classes")
    classes = components.join(smallest, "component").select("node", "class_id")
    return signed.select("doc_id", "node").join(classes, "node").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: the one whose id is the class's.

    Of several rows with that id one stays.  Rows without an id all stay."""
    rows = near_duplicate_classes(docs, least).dropna(subset="doc_id").groupBy(F.col("doc_id").alias("id")).agg(F.count_if(F.col("doc_id") == F.col("class_id")).alias("kept_rows"))
    # Fewer are dropped than kept, so this list is the one more often short enough to broadcast.
    others = materialize(rows.where("kept_rows != 1"), "dropped_documents")
    result = docs.join(others, docs["doc_id"] == others["id"], "left_anti")
    repeated = others.where("kept_rows > 1")
    if repeated.isEmpty():
        return result
    return result.unionByName(docs.join(repeated, docs["doc_id"] == repeated["id"], "left_semi").dropDuplicates(["doc_id"]))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
