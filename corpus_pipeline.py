"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes (spark, docs, source folder) and works on all that the one before it kept. Its result is
written as Parquet and read again, so a stage that fails starts from a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from emporium.llm.common import read_documents, store


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a scorer learnt from the labels does not call toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares most of its runs of five words."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document of the mix, by the vocabulary in TOKENIZER_DIR, and a digest of the text they decode to."""
    return byte_bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
