"""A table of encoded texts, the common ground of packing and of token files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts
from marketlake.llm.tokens import TextEncoder

# Texts encoded at once, in characters; a longer text is encoded alone.
GROUP_CHARS = 4_000_000

encoder = lru_cache(maxsize=1)(TextEncoder)  # a Python worker keeps its cache between tasks


def text_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The texts of column 1 in groups of bounded length, with each group's first row."""
    group, first, chars = [], 0, 0
    for row, text in enumerate(batch.column(1)):
        text = text.as_py()
        if group and chars + len(text) > GROUP_CHARS:
            yield first, group
            group, first, chars = [], row, 0
        group.append(text)
        chars += len(text)
    if group:
        yield first, group


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer, dtype).encode
    part, start, width = TaskContext.get().partitionId(), 0, np.dtype(dtype).itemsize
    end = np.array([end_id], dtype=dtype).tobytes()
    for batch in batches:
        for first, texts in text_groups(batch):
            ids = [encode(text) + end for text in texts]
            n = np.array([len(x) // width for x in ids], dtype=np.int64)
            starts = start + np.cumsum(n) - n
            start += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(np.full(len(texts), part, dtype=np.int32)),
                    pa.array(starts),
                    pa.array(n),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "part", "start", "n_tokens", "ids"],
            )


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Each document's token ids, with ``end_id`` behind them, as numbers of type ``dtype``.

    ``start`` counts the ids before the document in its part, which is the task that encoded
    it. Save the result before using ``part``: a task that runs anew gets the same part but
    may see its rows in another order.
    """
    return whole_texts(docs).mapInArrow(
        partial(_encode, tokenizer=tokenizer, end_id=end_id, dtype=dtype),
        "doc_id long, part int, start long, n_tokens long, ids binary",
    )


def with_global_start(encoded: DataFrame) -> DataFrame:
    """Turn ``start`` into the number of ids before the document in all parts.

    Each part's total is summed first, so the running sum is over one row per part.
    """
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        encoded.join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("before")
    )
