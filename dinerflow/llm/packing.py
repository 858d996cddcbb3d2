"""Packing documents into training sequences of fixed length.

Documents are tokenized, cut into pieces no longer than a sequence, and packed
best-fit decreasing, one partition of pieces at a time.  Dual feasible functions
give a lower bound on the sequences that a partition needs.  Where packing meets
the bound, it is optimal and final.  The other partitions put the documents of
their sequences with gaps together, deal them anew and pack them again, until the
bounds are met, one partition is left or another turn saves next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.tokens import byte_tokens, tokenizer_file
from dinerflow.session import materialize, read_table

LENGTH = 2048
#: Pieces that one task packs together, on average.
PER_PARTITION = 2_500
#: Packing ends when a turn saves no more than this share of its sequences: none
#: of fewer than 10,000.
LEAST_SAVED = 1e-4


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences that can hold pieces of these lengths, as far as two
    families of dual feasible functions tell.

    The first rounds pieces that leave less than ``t`` free up to a whole
    sequence and drops those shorter than ``t``, for every ``t`` up to half the
    capacity.  The second rounds lengths down to multiples of a k-th."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    bounds = [int((large + -(-middle // capacity)).max())]
    for k in range(1, 21):
        parts = (k + 1) * lengths
        exact = parts % capacity == 0
        bounds.append(int(-(-np.where(exact, lengths * k, parts // capacity * capacity).sum() // (k * capacity))))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and the offset of every piece.

    ``free`` has one bit for every amount of room that some sequence has left."""
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = sequences = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                free &= ~(1 << room)
        else:
            room, sequence = capacity, sequences
            sequences += 1
        place[i], offset[i] = sequence, capacity - room
        if room > length:
            with_room[room - length].append(sequence)
            free |= 1 << (room - length)
    return place, offset


def pack(pieces: DataFrame, capacity: int = LENGTH, per_partition: int = PER_PARTITION) -> DataFrame:
    """Pack ``pieces`` (``item`` unique, ``length`` from 1 to ``capacity``) into
    sequences: ``item, sequence_id, offset``, gapless from 0 in each sequence."""

    def packed(turn: int):
        def one(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["length", "item"], ascending=[False, True])
            lengths = group["length"].to_numpy()
            place, offset = best_fit(lengths, capacity)
            used = np.bincount(place, weights=lengths)
            final = (used[place] == capacity) | (len(used) <= lower_bound(lengths, capacity))
            return pd.DataFrame({"item": group["item"], "length": lengths, "sequence_id": (turn << 56) + (int(group["part"].iloc[0]) << 28) + place, "offset": offset, "final": final})

        return one

    def sizes(df: DataFrame) -> tuple[int, int]:
        """Pieces and sequences; each sequence has one piece at offset 0."""
        return df.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()

    waiting, results, turn = pieces.select("item", "length"), [], 0
    count, before = pieces.count(), None
    while count:
        parts = -(-count // per_partition)
        dealt = waiting.select("item", "length").withColumn("part", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(parts)))
        done = materialize(dealt.groupBy("part").applyInPandas(packed(turn), "item long, length long, sequence_id long, offset long, final boolean"), f"packed_{turn}")
        now = sizes(done)[1]
        if parts == 1 or before is not None and before - now <= LEAST_SAVED * before:
            results.append(done if before is None or now <= before else waiting)
            break
        results.append(done.where("final"))
        waiting, turn = done.where("not final"), turn + 1
        count, before = sizes(waiting)
    placed = pieces.sparkSession.createDataFrame([], "item long, sequence_id long, offset long")
    for result in results:
        placed = placed.unionByName(result.select("item", "sequence_id", "offset"))
    return placed


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), end each with ``end_id`` and cut
    longer ones into pieces of ``length`` ids, of which the first may be shorter.

    Returns ``item`` (a number for every piece), ``doc_id, piece, start, length,
    ids_crc32``, and with ``keep_ids`` the ``ids`` as 32-bit little-endian bytes.
    A null or empty text is the end id alone; repeated rows are cut repeatedly."""
    end = end_id.to_bytes(4, "little")
    fields = [("item", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    schema = pa.schema(fields if keep_ids else fields[:-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, item = byte_tokens(tokenizer).encode, TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                count = len(ids) // 4
                starts = [0, *range(count % length or length, count, length)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], count])):
                    own = ids[4 * start : 4 * stop]
                    rows.append((item, doc_id, piece, start, stop - start, zlib.crc32(own), own)[: len(schema)])
                    item += 1
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    types = "item long, doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, types)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of ``length`` ids.

    The columns of ``cut_documents`` without ``item``, then ``sequence_id`` and
    ``offset``.  A piece that fills a sequence needs no packing."""
    pieces = materialize(cut_documents(docs, tokenizer, end_id, length, keep_ids), "pieces")
    whole = F.col("length") == length
    placed = pack(pieces.where(~whole), length)
    alone = pieces.where(whole).withColumns({"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")})
    return pieces.where(~whole).join(placed, "item").unionByName(alone).drop("item")


def training_sequences(packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """The sequences themselves, from ``pack_documents`` with ``keep_ids`` and the same
    ``length``: ``sequence_id``, ``ids`` (32-bit little-endian), the pieces' ids in order
    of their offsets, and the pieces' ``doc_ids`` and ``offsets`` in the same order.

    A group is one sequence, so it never holds more than a sequence's ids.  A piece that
    fills a sequence is one already and isn't shuffled."""
    alone = (F.col("length") == length) & (F.col("sequence_id") < 0)
    whole = packed.where(alone).select("sequence_id", F.array("doc_id").alias("doc_ids"), F.array("offset").alias("offsets"), "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    grouped = packed.where(~alone).groupBy("sequence_id").agg(parts)
    return grouped.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"), joined.alias("ids")).unionByName(whole)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
