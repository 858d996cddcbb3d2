"""Align the tokens that two tokenizers cut the same text into.

Token A comes from a byte-level BPE vocabulary file, token B from a sentencepiece
model.  The decoded bytes of the tokens tell where each ends in the text's UTF-8 form,
also where a character of several bytes is spread over several tokens, such as
sentencepiece's byte tokens ``<0xHH>``.

Places where tokens of both kinds end cut a text into groups.  Two tokens are linked
if their bytes overlap, and the whole corpus is counted for how often each pair of
ids is linked, which shows the usual counterpart of an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dinerflow.llm.tokens import byte_tokens, tokenizer_file
from dinerflow.session import materialize, read_table

#: Pairs of ids, the most frequent ones, whose counts every task holds (16 MB).
#: The counts of all others are joined.
FREQUENT_PAIRS = 1 << 20
#: Pairs of single texts that a task adds up at once, and distinct ones that it keeps
#: before it passes them on.
WAITING, KEPT = 1 << 20, 1 << 21


class Vocabularies:
    """The tokens of both files, as bytes and as lengths by id."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = byte_tokens(byte_file).encoding, SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(p) for p in self.b_bytes])
        self.a_lengths = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_lengths[self.a.encode_single_token(token)] = len(token)
        size = max(self.a.n_vocab, len(pieces))
        self.digits = np.array([str(i) for i in range(size)], f"S{len(str(size - 1))}").view(np.uint8).reshape(size, -1)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and B of a text with a space before it; none if the text is
        empty or a tokenizer changes it."""
        if text:
            ids = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + text).encode("utf-8", "surrogatepass"):
                return np.array(self.a.encode_ordinary(" " + text), np.uint32), np.array(ids, np.uint32)
        return np.empty(0, np.uint32), np.empty(0, np.uint32)


@cache
def vocabularies(byte_file: str, piece_file: str) -> Vocabularies:
    """Both vocabularies, loaded once per Python process."""
    return Vocabularies(byte_file, piece_file)


class Alignment(NamedTuple):
    """Links as A id * 2^32 + B id, and how many tokens precede the end of each group."""

    pairs: np.ndarray
    a_before: np.ndarray
    b_before: np.ndarray


def align(a: np.ndarray, b: np.ndarray, known: Vocabularies) -> Alignment:
    """Link the tokens of one text.  Between two neighbouring token ends, of either
    kind, lie one token of A and one of B, and no two such places have the same two."""
    a_ends, b_ends = known.a_lengths[a].cumsum(), known.b_lengths[b].cumsum()
    ends = np.zeros(a_ends[-1] + 1 if len(a) else 0, np.uint8)
    ends[a_ends] = 1
    ends[b_ends] += 2
    kinds = ends[ends > 0]
    a_ended, b_ended = (kinds & 1).cumsum(dtype=np.int64), (kinds >> 1).cumsum(dtype=np.int64)
    pairs = a[a_ended - (kinds & 1)].astype(np.int64) << 32 | b[b_ended - (kinds >> 1)]
    both = kinds == 3
    return Alignment(pairs, a_ended[both], b_ended[both])


def groups_text(a: np.ndarray, b: np.ndarray, found: Alignment, known: Vocabularies) -> bytes:
    """The groups like ``a1,a2|b1;a3|b2,b3``."""
    if not len(a):
        return b""
    a_sizes, b_sizes = np.diff(found.a_before, prepend=0), np.diff(found.b_before, prepend=0)
    a_at = np.arange(len(a)) + np.repeat(found.b_before - b_sizes, a_sizes)
    b_at = np.arange(len(b)) + np.repeat(found.a_before, b_sizes)
    written = np.empty((len(a) + len(b), 1 + known.digits.shape[1]), np.uint8)
    written[:, 0] = ord(",")
    written[a_at[found.a_before - a_sizes], 0] = ord(";")
    written[b_at[found.b_before - b_sizes], 0] = ord("|")
    written[a_at, 1:], written[b_at, 1:] = known.digits[a], known.digits[b]
    return written[written > 0].tobytes()[1:]


def _summed(pairs: Sequence[np.ndarray], numbers: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with their added numbers."""
    joined = np.concatenate(pairs)
    order = np.argsort(joined)
    distinct, first = np.unique(joined[order], return_index=True)
    return distinct, np.add.reduceat(np.concatenate(numbers)[order], first) if len(first) else np.empty(0, np.int64)


def _ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for a, b in zip(batch.column("a"), batch.column("b")):
        yield np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)


def encode_twice(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and the ids of both tokenizers (``a``, ``b``: unsigned 32-bit) of every row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(byte_file, piece_file)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [known.encode(text.as_py()) for text in part.column(1)]
                yield pa.record_batch([part.column(0), *(pa.array([pair[i].tobytes() for pair in ids], pa.binary()) for i in (0, 1))], names=["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, a binary, b binary")


def linked_pairs(encoded: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``pair`` (A id * 2^32 + B id) and ``n``: how many links of the corpus hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, none = vocabularies(byte_file, piece_file), np.empty(0, np.int64)
        waiting, size = [(none, none)], 0
        for batch in batches:
            for a, b in _ids(batch):
                waiting.append(np.unique(align(a, b, known).pairs, return_counts=True))
                size += len(waiting[-1][0])
                if size > WAITING:
                    waiting, size = [_summed(*zip(*waiting))], 0
                    if len(waiting[0][0]) > KEPT:
                        yield pa.record_batch(list(map(pa.array, waiting[0])), names=["pair", "n"])
                        waiting = [(none, none)]
        yield pa.record_batch(list(map(pa.array, _summed(*zip(*waiting)))), names=["pair", "n"])

    return encoded.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, digest: bool = False, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of every document (``doc_id``, ``text``).

    Returns per row ``doc_id``; the numbers of A and B tokens, groups and links
    (``n_a, n_b, n_groups, n_links``); ``n_best``, the links whose pair is the most
    frequent one of its B id, ties included; ``count_sum``, the corpus-wide counts of
    the links' pairs added up; and ``groups``, like ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` its SHA-256 in hexadecimal.  Null and empty texts, and those that a
    tokenizer changes, have zeros and an empty string.  Repeated rows count as often
    as they occur.

    Texts are encoded once and their ids written out.  The counts of the most
    ``frequent`` pairs, which nearly all links hold, go to every task.  Links of other
    pairs leave the task as rows and are joined with the counts."""
    encoded = encode_twice(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id())
    encoded = materialize(encoded, "encoded_twice")
    counts = materialize(linked_pairs(encoded, byte_file, piece_file), "linked_pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("best"))  # one row per id of the vocabulary
    best_rows = best.toArrow()
    most = np.zeros(1 + max(best_rows["b"].to_pylist(), default=0), np.int64)
    most[best_rows["b"].to_numpy()] = best_rows["best"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((top["pair"].to_numpy(), top["n"].to_numpy(), most))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (pairs, numbers, most) = vocabularies(byte_file, piece_file), shared.value
        for batch in batches:
            rows = []
            for a, b in _ids(batch):
                found = align(a, b, known)
                own, times = np.unique(found.pairs, return_counts=True)
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                listed = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                n, listed_times = numbers[at[listed]], times[listed]
                text = groups_text(a, b, found, known)
                groups = hashlib.sha256(text).hexdigest() if digest and text else text.decode()
                is_best = n == most[own[listed] & 0xFFFFFFFF]
                rest = np.repeat(own[~listed], times[~listed]).tolist()
                rows.append((len(a), len(b), len(found.a_before), len(found.pairs), int(listed_times[is_best].sum()), int((n * listed_times).sum()), groups, rest))
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64())]
            made = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types)), batch.column("row")]
            yield pa.record_batch(made, names=[*names, "rest", "row"])

    names = [c.split()[0] for c in _RESULT.split(", ")]
    scored = encoded.mapInArrow(score, _RESULT + ", rest array<long>, row long")
    if len(top) < frequent:
        return scored.select(*names)
    links = materialize(scored.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")), "rare_links")
    rare = links.join(counts, "pair").join(F.broadcast(best), b_id == F.col("b"))
    is_best = F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)
    added = rare.groupBy("row").agg(F.sum(is_best).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more"))
    total = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return scored.drop("rest").join(added, "row", "left").withColumns(total).select(*names)


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tokenizers' tokens of every document aligned, with a digest of the groups."""
    docs = read_table(spark, base_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
