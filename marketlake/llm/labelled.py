"""A bounded sample of labelled texts, on which a classifier is fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int
) -> DataFrame:
    """About ``rows`` texts with their label: ``doc_id``, ``text`` and ``label`` (0 or 1).

    They are spread evenly over all labelled rows for which ``learn``, a condition on
    ``doc_id``, holds. Rows without an id or a label can't be learned from. Of an id's
    contradicting labels the larger counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn)
    share = min(1.0, rows / max(1, known.count()))
    # The hash's top 31 bits are even over all ids.
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 33) < int(share * (1 << 31)))
    chosen = chosen.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    return whole_texts(docs).join(F.broadcast(chosen), "doc_id")
