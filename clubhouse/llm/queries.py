"""The operators applied to a folder's whole documents table, with production parameters.

Tokenizer files lie in `tokenizers`, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm import (
    byte_bpe,
    exact_dedup,
    licenses,
    manifest,
    personal_data,
    quality_compression,
    quality_ngrams,
    simhash,
    source_mixing,
    suffix_dedup,
    token_counts,
    training_order,
    whitening,
)
from clubhouse.llm.documents import LOWER, UPPER, read_documents
from clubhouse.sources.club import scratch_path


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document."""
    docs = read_documents(spark, folder)
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score between 0 and 1 for every document, learned from labelled ones."""
    docs = read_documents(spark, folder)
    return quality_compression.score_documents(docs, quality_compression.train(docs, read_labels(spark, folder)))


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_documents(spark, folder), _tokenizer(tokenizers, "byte_bpe_50k.json"), cache)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur elsewhere are removed."""
    return suffix_dedup.remove_repeats(read_documents(spark, folder), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts for every document, and whether it reads like trusted text."""
    trusted = quality_ngrams.pick_trusted(read_labels(spark, folder))
    return quality_ngrams.judge_documents(read_documents(spark, folder), trusted)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, and the text decoded from them, as digests."""
    ranks = _tokenizer(tokenizers, "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(read_documents(spark, folder), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return source_mixing.mix_sizes(read_documents(spark, folder))


def write_training_order(spark: SparkSession, folder: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token ids in a shuffled order; where each one lies in the shards.

    The shards go to `path`, by default a fresh folder under the checkpoint folder.
    """
    path = path or scratch_path(spark, "training-order")
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    slots = training_order.write_in_training_order(read_documents(spark, folder), ranks, path)
    return slots.join(training_order.read_sequences(spark, path).drop("shard"), "slot")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_copies(read_documents(spark, folder), shingle=3, max_distance=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_copies(read_documents(spark, folder))


def check_manifest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write a Merkle manifest of all documents and check every row against it, a third of them with their A-Z in lower case.

    The manifest goes to `path`, by default a fresh folder under the checkpoint folder.
    """
    path = path or scratch_path(spark, "merkle")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    presented = F.when(altered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    root = manifest.build(read_documents(spark, folder), path, presented)
    return manifest.check(spark, path, root)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(read_documents(spark, folder))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return whitening.whiten(vectors, 8).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
