"""Token files: documents as compressed token ids, readable one at a time.

Each document's ids are compressed on their own with zstandard, using a shared
dictionary trained on serialized ids, so short documents compress well and can
be read without their neighbours.  The files hold blocks of about a megabyte in
ascending ``doc_id`` order.  A block has an index (ids and offsets), its frames,
and the hash of the dictionary it needs.  Parquet carries the blocks, so Spark
commits them safely to any store and skips blocks by their ``first_id`` and
``last_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.tokens import tokenizer_file, word_tokens
from dinerflow.session import job_dir, read_table

BLOCK_BYTES = 1 << 20
#: The dictionary's size, and how many documents it is trained on at most.  It
#: changes the size of the files, never what they hold.
DICTIONARY_BYTES, DICTIONARY_DOCUMENTS = 64 << 10, 2_000

_BLOCK = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int64())), ("frames", pa.large_binary())])
_BLOCK_TYPES = "part int, part_start long, first_id long, last_id long, dictionary string, doc_ids array<long>, offsets array<int>, lengths array<long>, frames binary"


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the ids of some documents, chosen by a hash of
    ``doc_id``; empty if there is too little text to train one."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([word_tokens(tokenizer).encode(t or "")[: 4 << 10] for t in batch.column(1).to_pylist()], pa.binary())], names=["ids"])

    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)
    samples = sorted(r.ids for r in _documents(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(encoded, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of documents (``doc_id``, ``text``) in ascending ``doc_id``
    order (nulls first, equal ids by text) under ``path``.

    ``end_id`` ends every document; a null or empty text is the end id alone."""
    dictionary, end = train_dictionary(docs, tokenizer), end_id.to_bytes(4, "little")
    name = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, written = word_tokens(tokenizer).encode, TaskContext.get().partitionId(), 0
        compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        ids, lengths, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            row = [part, written, known[0] if known else None, known[-1] if known else None, name, ids, offsets, lengths, b"".join(frames)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, _BLOCK.types)], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                ids.append(doc_id)
                lengths.append(len(tokens) // 4)
                frames.append(compress(tokens))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    written += sum(lengths)
                    ids, lengths, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered = _documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCK_TYPES).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """Read documents back: ``doc_id, start, ids``, where ``start`` counts the ids
    of all documents before it and ``ids`` are 32-bit little-endian bytes.

    ``only`` selects blocks by ``first_id`` and ``last_id``.  Only one number per
    written partition passes through the driver."""
    dictionaries = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    table = spark.read.parquet(f"{path}/blocks")
    totals = table.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    starts = dict(zip((r.part for r in totals), np.cumsum([0, *(r.n for r in totals)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = {n: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None) for n, d in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                frames, offsets = memoryview(row["frames"]), row["offsets"]
                ids = [tools[row["dictionary"]].decompress(frames[a:b]) for a, b in zip(offsets, offsets[1:])]
                before = np.cumsum([starts[row["part"]] + row["part_start"], *row["lengths"]])[:-1]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    wanted = table if only is None else table.where(only)
    return wanted.mapInArrow(documents, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """One document's row, from the blocks that can hold it."""
    return read_token_files(spark, path, F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).where(F.col("doc_id") == doc_id)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files and describe what is read back."""
    path = job_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    ids = F.col("ids")
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
