"""What the operators share: reading whole texts and asking the session for its width."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row; a null text is empty, other columns go."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in hex digits; a null text is an empty one."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text aren't in ``dropped`` (``doc_id``, ``text_sha256``).

    The list grows with the corpus, so both sides are shuffled at any size.
    """
    return docs.join(dropped.hint("merge"), _same_document(docs, dropped), "left_anti")


def keep_single(docs: DataFrame, dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """Like :func:`without_documents`, with only one row of each document in ``repeated``."""
    if repeated.isEmpty():
        return without_documents(docs, dropped)
    several = docs.join(repeated, _same_document(docs, repeated), "left_semi")
    digest = "text_sha256 of the row"
    single = several.withColumn(digest, text_digest(F.col("text"))).dropDuplicates(["doc_id", digest])
    return without_documents(docs, dropped.unionByName(repeated)).unionByName(single.drop(digest))


def _same_document(docs: DataFrame, found: DataFrame) -> Column:
    same_text = text_digest(docs["text"]) == found["text_sha256"]
    return same_text & docs["doc_id"].cast("long").eqNullSafe(found["doc_id"])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster built-in."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
