"""Exact duplicates by a persistent index of text digests.

The index is a table with one row per distinct text: its SHA-256 digest, bucketed and sorted
by it, and the document that stands for the text. New documents are first reduced to one row
per text, so a text with very many copies is one row of the join. A sort-merge anti-join with
the index then leaves the texts it lacks, which are appended. The index side is never
shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import keep_single, whole_texts
from marketlake.session import materialize


def append_texts(texts: DataFrame, index: str, buckets: int) -> None:
    """Append ``digest`` and ``keep_id`` of the texts that the table ``index`` lacks.

    A table that doesn't exist yet is made empty first, so that every load takes the same way.
    """
    spark = texts.sparkSession
    texts = texts.select("digest", "keep_id")
    if not spark.catalog.tableExists(index):
        _append(spark.createDataFrame([], texts.schema), index, buckets)
    known = spark.table(index).select("digest")
    # Saved first: a table can't be read and written by one query.
    _append(materialize(texts.join(known.hint("merge"), "digest", "left_anti"), "new-texts"), index, buckets)


def _append(texts: DataFrame, index: str, buckets: int) -> None:
    (
        texts.repartition(buckets, "digest")
        .write.mode("append")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(index)
    )


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Find each document's exact copies, here and in the table ``index``, and extend it.

    Texts are equal when they are identical; a null text is an empty one. Returns per
    document ``doc_id``, ``keep_id`` (the document that stands for its text: the one in the
    index, or else the largest new ``doc_id``), ``group_size`` (rows of ``docs`` with this
    text), ``kept`` and ``text_sha256``. Rows that repeat both id and text are one document:
    they give one row and count in ``group_size``. A text that only rows without a ``doc_id``
    have keeps one of them, with null ids. No rows give no rows.

    ``buckets`` is fixed when the table is first written; size it to about 128 MB a bucket
    (40 bytes a text).
    """
    spark = docs.sparkSession
    digested = whole_texts(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    digested = materialize(digested.groupBy("digest", "doc_id").agg(F.count("*").alias("n")), "digests")
    texts = materialize(
        digested.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")),
        "texts",
    )
    append_texts(texts, index, buckets)
    known = spark.table(index).select("digest", "keep_id").hint("merge")
    # Saved, so that the last join can split the copies of one text among tasks.
    texts = materialize(texts.drop("keep_id").join(known, "digest"), "kept-texts")
    return digested.join(texts, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


@contextmanager
def single_use_index(spark: SparkSession) -> Iterator[str]:
    """The name of a new index table, which is dropped behind the block that uses it."""
    name = f"text_digests_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def keep_distinct_texts(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, one for each text, with all their columns."""
    found = materialize(deduplicate(docs, index).where("group_size > 1 or not kept"), "copies")
    # A text with more rows than documents has repeated rows.
    repeated = found.groupBy("text_sha256").agg(
        F.max(F.when(F.col("kept"), F.col("doc_id"))).alias("doc_id"),
        F.expr("any(kept) and max(group_size) > count(*)").alias("repeated"),
    )
    repeated = materialize(repeated.where("repeated").select("doc_id", "text_sha256"), "repeated-rows")
    return keep_single(docs, found.where("not kept").select("doc_id", "text_sha256"), repeated)
