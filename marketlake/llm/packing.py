"""Packing: all documents as one stream of token ids, cut into sequences of equal length.

The first pass encodes the texts and sums the tokens of each part of the table. Prefix sums
over these few totals give every document its place in the stream. The second pass cuts it:
a document that crosses a boundary gets one piece on each side. Nothing is shuffled, and
only the very last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokens_table import encode_texts, with_global_start
from marketlake.session import materialize

STORED = "<u2"  # ids below 65,536 take two bytes while they wait for the second pass


def _cut(batches: Iterator[pa.RecordBatch], length: int, stored: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch.column("start").to_numpy()
        n = batch.column("n_tokens").to_numpy()
        pieces = (starts + n - 1) // length - starts // length + 1
        row = np.repeat(np.arange(len(n)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = starts[row] // length + nth
        first = np.maximum(sequence * length, starts[row])
        last = np.minimum((sequence + 1) * length, starts[row] + n[row])
        # The ids lie in one buffer, document after document.
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=stored).astype("<u4")
        before = (np.cumsum(n) - n)[row] + first - starts[row]
        ends = np.cumsum(last - first)
        assert len(row) == 0 or (ends[-1] == len(ids) and (before == ends - (last - first)).all())
        cuts = np.concatenate([[0], ends]).astype(np.int64) * 4
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(first - starts[row]),
                pa.array(last - first),
                pa.array(n[row]),
                pa.array(sequence),
                pa.array(first - sequence * length),
                pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]
                ).cast(pa.binary()),
            ],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the documents' token ids into sequences of ``length`` ids.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit numbers). A null or empty text is
    one ``end_id``. Repeated rows, and rows without a ``doc_id``, are documents of their own.
    No rows give no rows.
    """
    encoded = materialize(encode_texts(docs, tokenizer, end_id, STORED), "tokens")
    placed = with_global_start(encoded).select("doc_id", "start", "n_tokens", "ids")
    return placed.mapInArrow(
        partial(_cut, length=length, stored=STORED),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids binary",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` and ``doc_ids`` in order of place."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )
