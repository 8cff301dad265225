"""From raw documents to encoded training text: one Spark job a stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents, so a failed run can
go on after its last complete stage when it is given the same root again.

Null and empty texts are documents without words; texts of any length are read
whole. Rows with equal texts count as copies, of which one stays. An empty table
gives an empty result. Other columns are kept up to the last stage, whatever
their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clubhouse.llm import byte_bpe, exact_dedup, quality_compression, simhash, source_mixing
from clubhouse.llm.documents import read_documents
from clubhouse.llm.queries import read_labels
from clubhouse.sources.club import scratch_path
from clubhouse.sources.warehouse import Warehouse, stage_plan, staged_plan


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad."""
    return quality_compression.keep_good(docs, quality_compression.train(docs, read_labels(spark, folder)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text, ignoring the case of A-Z."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of close SimHash fingerprints."""
    return simhash.drop_near_copies(docs, shingle=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, and the text they decode to; one row a document and copy."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents, each written under `root` and read again.

    Stages that are complete under `root` are not repeated, so each folder of
    documents needs a root of its own; by default a fresh one under the
    checkpoint folder.
    """
    store = Warehouse(spark, root or scratch_path(spark, "corpus"))
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        place = store.run_folder("corpus", name.replace(" ", "-"))
        done = staged_plan(store, place)
        docs = stage_plan(store, place, stage(spark, docs, folder)) if done is None else done
    return docs
