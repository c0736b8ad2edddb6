"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with the same
columns; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from marketlake.llm.common import read_table
from marketlake.llm.queries import byte_tokenizer, learnable
from marketlake.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject the documents that the quality ranking puts below its threshold."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), learnable())


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    with exact_dedup.single_use_index(spark) as index:
        return exact_dedup.keep_distinct_texts(docs, index)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return near_dedup.keep_one_per_group(docs, shingle_words=3)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that repeat ten words of a benchmark item in a row."""
    return decontaminate.keep_clean(docs, read_table(spark, sf_dir, "benchmark"), length=10)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 token ids."""
    return packing.pack(docs, byte_tokenizer(), length=1024)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("benchmark decontamination", clean_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``; each writes what it keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
