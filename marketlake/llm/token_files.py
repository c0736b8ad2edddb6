"""Compressed token files: canonical, length-limited Huffman codes over a whole corpus.

One code serves all files. It is made from the counts of every id and stored as one code
length per id, from which writer and reader derive the same codes. Documents are written in
ascending ``doc_id`` order as rows of a Parquet table: each row is a shard of consecutive
documents whose codes form one string of bits. Every 256 ids the bit position is noted as a
checkpoint; the blocks between checkpoints are independent, so a reader decodes all blocks
of a shard side by side, one table look-up per id, or only the blocks it needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tokens_table import encode_texts, with_global_start
from marketlake.session import materialize

BLOCK = 256  # ids between two checkpoints
SHARD = 2_000_000  # ids after which a shard ends
MAX_BITS = 20  # longest code; a reader's table has 2^20 entries
STORED = "<u2"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Huffman code length of each id, none over ``limit``; ids without a count get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    heap = [(int(counts[i]), k) for k, i in enumerate(used)]
    heapq.heapify(heap)
    parent, node = {}, len(used)
    while len(heap) > 1:
        (a, x), (b, y) = heapq.heappop(heap), heapq.heappop(heap)
        parent[x] = parent[y] = node
        heapq.heappush(heap, (a + b, node))
        node += 1
    depth = {node - 1: 0}
    for x in range(node - 2, -1, -1):
        depth[x] = depth[parent[x]] + 1
    found = np.minimum([depth[k] for k in range(len(used))], limit).astype(np.int64)
    # Shortened codes overfill the tree: lengthen the rarest ids that still can be.
    excess = int((1 << (limit - found)).sum()) - (1 << limit)
    for k in np.argsort(counts[used], kind="stable"):
        while excess > 0 and found[k] < limit:
            found[k] += 1
            excess -= 1 << (limit - int(found[k]))
    lengths[used] = found
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's code, and all ids with a code in the order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    starts = np.cumsum(steps) - steps
    codes[order] = (starts >> (MAX_BITS - lengths[order].astype(np.int64))).astype(np.uint64)
    return codes, order


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as one string of bits, and the bit position of every block."""
    n = lengths[ids].astype(np.int64)
    ends = np.cumsum(n)
    at = ends - n
    size = int(ends[-1]) if len(ends) else 0
    words = np.zeros(size // 64 + 2, dtype=np.uint64)
    word, room = at >> 6, 64 - (at & 63) - n
    code = codes[ids]
    # A code lies in one 64-bit word or goes on in the next one.
    whole = room >= 0
    head = np.where(
        whole, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64)
    )
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    if len(firsts):
        words[word[firsts]] |= np.bitwise_or.reduceat(head, firsts)
    over = np.flatnonzero(~whole)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), at[::BLOCK]


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """For every possible next ``MAX_BITS`` bits: the id, and its code length in the low byte."""
    _, order = canonical_codes(lengths)
    repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    table = np.zeros(1 << MAX_BITS, dtype=np.int64)
    table[: int(repeats.sum())] = np.repeat(order * 256 + lengths[order], repeats)
    return table


def decode_bits(bits: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids behind ``checkpoints``; all blocks advance together."""
    raw = np.frombuffer(bits, dtype=np.uint8)
    # The 32 bits from every byte on hold MAX_BITS bits from any of its 8 positions.
    padded = np.concatenate([raw, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    window = padded[:-4] << 24 | padded[1:-3] << 16 | padded[2:-2] << 8 | padded[3:-1]
    at = checkpoints.astype(np.int64)
    out = np.zeros((BLOCK, len(at)), dtype=np.uint32)
    rest = n - BLOCK * (len(at) - 1)
    for k in range(min(BLOCK, n)):
        if k == rest:
            at = at[:-1]
        found = table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
        out[k, : len(at)] = found >> 8
        at = at + (found & 255)
    return out.T.reshape(-1)[:n]


def _count_ids(batches: Iterator[pa.RecordBatch], n_ids: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, dtype=np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=STORED)
        counts += np.bincount(ids, minlength=n_ids)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _write_shards(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codes, _ = canonical_codes(lengths)
    part, start = TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    texts: list[bytes] = []
    held = 0

    def shard() -> pa.RecordBatch:
        nonlocal start, held
        ids = np.frombuffer(b"".join(texts), dtype=STORED)
        bits, checkpoints = encode_bits(ids, lengths, codes)
        sizes = [len(x) // np.dtype(STORED).itemsize for x in texts]
        row = [
            pa.array([part], pa.int32()),
            pa.array([start], pa.int64()),
            pa.array([len(ids)], pa.int64()),
            pa.array([docs], pa.list_(pa.int64())),
            pa.array([sizes], pa.list_(pa.int64())),
            pa.array([checkpoints], pa.list_(pa.int64())),
            pa.array([bits], pa.binary()),
        ]
        start += len(ids)
        held = 0
        docs.clear()
        texts.clear()
        return pa.RecordBatch.from_arrays(
            row, ["part", "start", "n_tokens", "docs", "sizes", "checkpoints", "bits"]
        )

    for batch in batches:
        for doc_id, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            docs.append(doc_id)
            texts.append(ids)
            held += len(ids)
            if held >= SHARD * np.dtype(STORED).itemsize:
                yield shard()
    if docs:
        yield shard()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode the documents and write them to the folder ``path``, by ascending ``doc_id``.

    ``path/code`` gets the code lengths and ``path/shards`` the shards. A null or empty text is
    one ``end_id``. Rows without a ``doc_id`` come first; repeated rows are all written. No rows
    give a readable, empty folder.
    """
    spark = docs.sparkSession
    encoded = materialize(encode_texts(docs, tokenizer, end_id, STORED), "tokens")
    n_ids = np.iinfo(STORED).max + 1
    counted = encoded.select("ids").mapInArrow(partial(_count_ids, n_ids=n_ids), "id long, n long")
    counts = np.zeros(n_ids, dtype=np.int64)
    for row in counted.groupBy("id").agg(F.sum("n").alias("n")).collect():  # one row per token id
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths).tolist()
    code = spark.createDataFrame([(i, int(lengths[i])) for i in used], "id int, bits int")
    code.coalesce(1).write.parquet(f"{path}/code")
    ordered = encoded.select("doc_id", "ids").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(
        partial(_write_shards, lengths=lengths),
        "part int, start long, n_tokens long, docs array<long>, sizes array<long>, "
        "checkpoints array<long>, bits binary",
    ).write.parquet(f"{path}/shards")


def _read_shards(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = decode_table(lengths)
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            ids = decode_bits(
                value["bits"].as_py(),
                value["checkpoints"].values.to_numpy(),
                value["n_tokens"].as_py(),
                table,
            )
            sizes = value["sizes"].values.to_numpy()
            ends = np.cumsum(sizes)
            cuts, raw = [0, *(ends * 4).tolist()], ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    value["docs"].values,
                    pa.array(value["start"].as_py() + ends - sizes),
                    pa.array(sizes),
                    pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the documents in the folder ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit numbers).
    """
    lengths = np.zeros(np.iinfo(STORED).max + 1, dtype=np.uint8)
    for row in spark.read.parquet(f"{path}/code").collect():  # one row per token id
        lengths[row.id] = row.bits
    shards = with_global_start(spark.read.parquet(f"{path}/shards"))
    return shards.select("start", "n_tokens", "docs", "sizes", "checkpoints", "bits").mapInArrow(
        partial(_read_shards, lengths=lengths),
        "doc_id long, start long, n_tokens long, ids binary",
    )
