"""Language-model scores of texts by deleted interpolation of word and word-pair estimates.

A token's probability mixes its maximum-likelihood estimate behind the previous word with its
smoothed frequency in the corpus. How much the pair estimate weighs depends on how often the
previous word was seen: words fall into buckets by powers of two of that count, and expectation-
maximisation learns each bucket's weight from a part of the corpus whose counts are held out.

The counts don't fit one machine, and every text needs only few of them. Texts are gathered in
blocks of some 400,000 tokens. Each block asks for the counts of its distinct words and pairs,
split by ranges of their hashes; every range is summed by one task and answered block by block.
However frequent a word is, a block asks for it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import shuffle_width
from marketlake.session import materialize

BLOCK_TOKENS = 400_000
SMOOTHING = 0.1
STEPS = 8  # steps of the estimates' ratio for each power of two, when weights are learned
END, BEGIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# What a block does with its documents' tokens.
SCORED, COUNTED, TUNING = 0, 1, 2


def _token_hashes(text: str) -> np.ndarray:
    """A hash for each word, lower-cased in A-Z, and one for the end of the text."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    found = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, count=len(words))
    return np.append(found, END)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, with bytes of equal weight side by side, and how many there are.

    They are packed here as Spark would else hold, sort and send them at their full length.
    """
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpacked(raw: bytes, dtype: str) -> np.ndarray:
    n, width = int.from_bytes(raw[:4], "little"), np.dtype(dtype).itemsize
    planes = pa.Codec("zstd").decompress(memoryview(raw)[4:], n * width)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(dtype).reshape(n)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes, and each hash's place among them.

    Sorting takes less memory than a hash table, as most pairs are distinct.
    """
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    places = np.empty(len(order), dtype=np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], places


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents; those that tune the weights have blocks of their own."""
    part, made = TaskContext.get().partitionId(), 0
    held: dict[bool, list[tuple]] = {False: [], True: []}
    size = {False: 0, True: 0}

    def block(tuning: bool) -> pa.RecordBatch:
        nonlocal made
        ids, roles, hashes = zip(*held[tuning], strict=True)
        vocabulary, places = _distinct(np.concatenate(hashes))
        n = np.array([len(x) for x in hashes], dtype=np.int64)
        row = {
            "block": pa.array([part << 32 | made], pa.int64()),
            "tuning": pa.array([tuning]),
            "counted": pa.array([int(n[np.array(roles) != SCORED].sum())], pa.int64()),
            "docs": pa.array([ids], pa.list_(pa.int64())),
            "roles": pa.array([roles], pa.list_(pa.int32())),
            "sizes": pa.array([n], pa.list_(pa.int64())),
            "vocabulary": pa.array([_packed(np.diff(vocabulary, prepend=np.uint64(0)))]),
            "places": pa.array([_packed(places.astype("<u4"))]),
        }
        made += 1
        held[tuning], size[tuning] = [], 0
        return pa.RecordBatch.from_pydict(row)

    for batch in batches:
        for doc_id, text, role in zip(*batch.columns, strict=True):
            hashes, role = _token_hashes(text.as_py()), role.as_py()
            tuning = role == TUNING
            if held[tuning] and size[tuning] + len(hashes) > BLOCK_TOKENS:
                yield block(tuning)
            held[tuning].append((doc_id.as_py(), role, hashes))
            size[tuning] += len(hashes)
    for tuning in held:
        if held[tuning]:
            yield block(tuning)


BLOCKS = (
    "block long, tuning boolean, counted long, docs array<long>, roles array<int>, "
    "sizes array<long>, vocabulary binary, places binary"
)


class _Block:
    """A block's tokens with their words and pairs, ``row`` being one row of the table."""

    def __init__(self, row: dict):
        self.sizes = row["sizes"].values.to_numpy()
        self.roles = row["roles"].values.to_numpy()
        self.words = np.cumsum(_unpacked(row["vocabulary"].as_py(), "<u8"), dtype=np.uint64)
        self.word = _unpacked(row["places"].as_py(), "<i4")
        self.first = np.cumsum(self.sizes) - self.sizes
        # In place, as two tasks share an executor's memory.
        mixed = np.roll(self.words[self.word], 1)
        mixed[self.first] = BEGIN
        mixed *= np.uint64(0x9FB21C651E98DF25)
        mixed += self.words[self.word]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        self.pairs, self.pair = _distinct(mixed)


def _row(batch: pa.RecordBatch | pa.Table, k: int) -> dict:
    return {name: batch.column(name)[k] for name in batch.schema.names}


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct words and pairs with its own counts, a row for each range of hashes."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = _row(batch, k)
            block = _Block(row)
            counted = np.repeat(block.roles != SCORED, block.sizes)
            for kind, hashes, place in ((0, block.words, block.word), (1, block.pairs, block.pair)):
                n = np.bincount(place[counted], minlength=len(hashes)).astype("<u4")
                ranges = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                cuts = list(zip(starts, [*starts[1:], len(hashes)], strict=True))
                gaps = [np.diff(hashes[a:b], prepend=np.uint64(0)) for a, b in cuts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array(ranges[starts] + (kind << bits), pa.int64()),
                        "block": pa.array([row["block"].as_py()] * len(cuts), pa.int64()),
                        "tuning": pa.array([row["tuning"].as_py()] * len(cuts), pa.bool_()),
                        "hashes": pa.array([_packed(x) for x in gaps], pa.binary()),
                        "n": pa.array([_packed(n[a:b]) for a, b in cuts], pa.binary()),
                    }
                )


def _answer(asked: pa.Table) -> pa.Table:
    """Sum a range's counts over all blocks; give each block those it asked for.

    ``rest`` leaves out the documents that tune the weights, ``total`` doesn't.
    """
    n = [_unpacked(x.as_py(), "<u4") for x in asked["n"]]
    sizes = np.array([len(x) for x in n])
    n = np.concatenate(n)
    known, place = _distinct(
        np.concatenate([np.cumsum(_unpacked(x.as_py(), "<u8"), dtype=np.uint64) for x in asked["hashes"]])
    )
    total = np.bincount(place, weights=n, minlength=len(known)).astype("<u8")
    tuned = np.repeat(asked["tuning"].to_numpy(), sizes)
    rest = total - np.bincount(place[tuned], weights=n[tuned], minlength=len(known)).astype("<u8")
    cuts = [0, *np.cumsum(sizes).tolist()]
    own = [place[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    seen = [int((total > 0).sum())] + [0] * (len(own) - 1)
    return pa.table(
        {
            "block": asked["block"],
            "range": asked["range"],
            "seen": pa.array(seen, pa.int64()),
            "total": pa.array([_packed(total[x]) for x in own], pa.binary()),
            "rest": pa.array(
                [_packed(rest[x]) if t else b"" for x, t in zip(own, asked["tuning"].to_pylist(), strict=True)],
                pa.binary(),
            ),
        }
    )


def _estimates(
    block: _Block, answers: pa.Table, column: str, tokens: int, distinct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count, its frequency, its estimate as a pair, and the context's bucket."""
    found = answers.sort_by("range")[column]
    counts = np.concatenate([_unpacked(x.as_py(), "<u8") for x in found])
    of_word, of_pair = counts[: len(block.words)], counts[len(block.words) :]
    count = of_word[block.word]
    context = np.roll(count, 1)
    # Every text has one beginning and one end.
    context[block.first] = of_word[np.searchsorted(block.words, END)]
    frequency = (count + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))
    as_pair = of_pair[block.pair] / np.maximum(context, 1)
    bucket = np.frexp(context.astype(np.float64))[1]  # 0 for no context, 1 for one, 2 for 2-3, ...
    return count, frequency, as_pair, bucket


def _ratios(blocks: pa.Table, answers: pa.Table, tokens: int, distinct: int) -> pa.Table:
    """How many held-out tokens have which ratio of the two estimates, by bucket."""
    block = _Block(_row(blocks, 0))
    _, frequency, as_pair, bucket = _estimates(block, answers, "rest", tokens, distinct)
    with np.errstate(divide="ignore"):
        step = np.round(STEPS * np.log2(as_pair / frequency))
    found = pd.DataFrame({"bucket": bucket.astype(np.int64), "step": step})
    found = found.groupby(["bucket", "step"]).size().reset_index(name="n")
    return pa.Table.from_pandas(found, preserve_index=False)


def learn_weights(ratios: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """Each bucket's weight of the pair estimate, by expectation-maximisation.

    ``ratios`` counts tokens (``n``) by ``bucket`` and ``step``, the logarithm of the pair
    estimate over the frequency. A bucket without tokens takes the next lower one's weight.
    """
    weights = np.zeros(66)
    for bucket in range(1, 66):
        own = ratios[ratios.bucket == bucket]
        weight = weights[bucket - 1]
        if len(own):
            ratio, n, weight = np.exp2(own.step.to_numpy() / STEPS), own.n.to_numpy(), 0.5
            for _ in range(rounds):
                weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
        weights[bucket] = min(weight, 0.999)  # an unseen pair must stay possible
    return weights


def _score(
    blocks: pa.Table, answers: pa.Table, tokens: int, distinct: int, weights: np.ndarray
) -> pa.Table:
    row = _row(blocks, 0)
    block = _Block(row)
    count, frequency, as_pair, bucket = _estimates(block, answers, "total", tokens, distinct)
    weight = weights[bucket]
    as_pair *= weight
    mixed = np.log10(as_pair + (1 - weight) * frequency)
    summed = partial(np.add.reduceat, indices=block.first)
    return pa.table(
        {
            "doc_id": row["docs"].values,
            "held_out": pa.array(block.roles == SCORED),
            "n_tokens": pa.array(block.sizes),
            "n_known": pa.array(summed((count > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(block.sizes), tokens, dtype=np.int64)),
            "base_score": pa.array(summed(np.log10(frequency))),
            "score": pa.array(summed(mixed)),
        }
    )


def score_texts(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Score every text of ``docs`` with a model learned from those that aren't ``held_out``.

    ``tuning`` marks the learned texts whose counts are held out while the weights are learned.
    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of these,
    known from learned texts), ``train_tokens`` (all learned tokens), ``base_score`` (log10
    probability by word frequency alone) and ``score`` (by the model). A null or empty text is
    an end only; repeated rows are texts of their own; a null condition is false. Without
    learned texts both scores rest on smoothing. No rows give no rows.
    """
    spark = docs.sparkSession
    role = F.when(F.coalesce(held_out, F.lit(False)), SCORED)
    role = role.when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(COUNTED)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        role.alias("role"),
    )
    blocks = materialize(texts.mapInArrow(_gather, BLOCKS), "token-blocks")
    bits = max(1, (shuffle_width(spark) - 1).bit_length())
    asked = blocks.mapInArrow(
        partial(_ask, bits=bits), "range long, block long, tuning boolean, hashes binary, n binary"
    )
    answers = asked.groupBy("range").applyInArrow(
        _answer, "block long, range long, seen long, total binary, rest binary"
    )
    answers = materialize(answers, "counts")
    size = blocks.agg(F.sum("counted"), F.sum(F.when(~F.col("tuning"), F.col("counted")))).first()
    tokens, rest_tokens = (int(x or 0) for x in size)
    distinct = int(answers.where(F.col("range") < 1 << bits).agg(F.sum("seen")).first()[0] or 0)

    tuned = blocks.where("tuning").groupBy("block")
    asked_by_tuned = answers.join(F.broadcast(blocks.where("tuning").select("block")), "block")
    ratios = tuned.cogroup(asked_by_tuned.groupBy("block")).applyInArrow(
        partial(_with_blocks, _ratios, tokens=rest_tokens, distinct=distinct),
        "bucket long, step double, n long",
    )
    weights = learn_weights(ratios.groupBy("bucket", "step").agg(F.sum("n").alias("n")).toPandas())
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        partial(_with_blocks, _score, tokens=tokens, distinct=distinct, weights=weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def _with_blocks(work, blocks: pa.Table, answers: pa.Table, **settings) -> pa.Table:
    return work(blocks, answers, **settings)
