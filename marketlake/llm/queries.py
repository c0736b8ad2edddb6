"""The operators applied to whole tables, with the settings used in production.

Each query takes ``(spark, folder)``, where ``folder`` holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, and returns one row per document,
page, vector or piece.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    clustering,
    decontaminate,
    exact_dedup,
    html_text,
    jaccard_join,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    quality,
    token_files,
    toxicity,
)
from marketlake.llm.common import read_table
from marketlake.session import checkpoint_dir, delete_at_exit


def byte_tokenizer() -> str:
    """The tokenizer file, in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), length=10
    )
    n_hit = decontaminate.words_hit(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's exact copies and the one that stays, by an index of its own."""
    with exact_dedup.single_use_index(spark) as index:
        return exact_dedup.deduplicate(read_table(spark, folder, "documents"), index)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 1024 token ids: one row per piece of a document."""
    pieces = packing.pack(read_table(spark, folder, "documents"), byte_tokenizer(), length=1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and read them back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, byte_tokenizer())
    delete_at_exit(spark, path)
    read = token_files.read_token_files(spark, path)
    return read.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; one in ten by its id is held out, one in ten tunes the weights."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    docs = read_table(spark, folder, "documents")
    return language_model.score_texts(docs, held_out=fold == 0, tuning=fold == 1)


def learnable() -> Column:
    """Two thirds of the ids; the classifiers learn no label of the others."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 != 1


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity and mark those that score 0.7 or more."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = toxicity.toxicity_scores(docs, labels, learnable())
    return _predictions(scores, 0.7)


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality and mark the good ones, which score 0.5 or more."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _predictions(quality.quality_scores(docs, labels, learnable()), 0.5)


def _predictions(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (~learnable()).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that six or more sources share.

    Copies of a document rarely reach more than five sources. Licences and notices reach six even
    where one source has a third of all documents.
    """
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents"), min_sites=6)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds, with a digest of each one's centroid."""
    found = clustering.cluster_vectors(read_table(spark, folder, "embeddings"), k=40, rounds=5)
    components = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of those that share 80% of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), shingle_words=5)
