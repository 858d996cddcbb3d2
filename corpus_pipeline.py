"""From raw documents to packed training sequences.

Five stages, each over everything that the one before it kept: drop documents of
low quality, keep one of each group of near duplicates, drop documents that hold
benchmark passages, mask personal data, and pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerflow.llm import decontamination, near_duplicates, packing, private_data, quality
from dinerflow.llm.tokens import tokenizer_file
from dinerflow.session import job_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents drawn by importance resampling towards those labelled good."""
    return quality.drop_low_quality(docs, quality.good_documents(read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers and secrets by placeholders."""
    return private_data.mask_private_data(docs, private_data.fit_span_classifier(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and join their pieces to sequences of up to 2048 ids, with
    the documents that each sequence is made of."""
    return packing.training_sequences(packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", mask_private_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is written to the session's shared checkpoint folder and
    read again, so a lost executor repeats part of one stage at most."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus_{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
