"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text is the set of its words, its pairs of neighbours and its pairs with one word between,
each hashed to a slot. FTRL-proximal learns a weight per slot: every coordinate has its own
rate, and the L1 penalty leaves most weights at exactly zero, so what is sent to the
executors stays small. Fitting needs one pass after another over the same rows and uses one
task with a bounded sample; scoring covers every text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts
from marketlake.llm.labelled import labelled_texts
from marketlake.llm.tokens_table import text_groups

SLOT_BITS = 22
BIAS = 0  # this slot belongs to every text
# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)


def feature_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all texts together: the row and slot of every word, pair and skip-pair."""
    from xxhash import xxh64_intdigest

    words = [t.encode("utf-8", "surrogatepass").translate(_WORDS).split() for t in texts]
    n = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.fromiter(
        (xxh64_intdigest(w) for own in words for w in own), np.uint64, count=int(n.sum())
    )
    row = np.repeat(np.arange(len(texts)), n)
    rows, found = [np.arange(len(texts)), row], [np.full(len(texts), BIAS), _slot(hashes)]
    for gap, mix in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[:-gap] == row[gap:]
        rows.append(row[:-gap][same])
        found.append(_slot((hashes[:-gap] * np.uint64(mix) + hashes[gap:])[same]))
    return np.concatenate(rows), np.concatenate(found)


def _slot(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fit_weights(
    texts: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 5,
    rate: float = 5.0,
    l1: float = 4.0,
    l2: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over the texts' slots; returns the slots with a weight and the weights."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(slots: np.ndarray) -> np.ndarray:
        over = np.maximum(np.abs(z[slots]) - l1, 0)
        return -np.sign(z[slots]) * over / ((1 + np.sqrt(n[slots])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(texts)):
            slots = texts[k]
            w = weights(slots)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            own_rate = (np.sqrt(n[slots] + slope**2) - np.sqrt(n[slots])) / rate
            z[slots] += slope - own_rate * w
            n[slots] += slope**2
    used = np.flatnonzero(np.abs(z) > l1)
    return used, weights(used)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [np.frombuffer(x.as_py(), "<i4") for x in batch.column("slots")]
        labels += batch.column("label").to_pylist()
    if texts:
        slots, weights = fit_weights(texts, np.array(labels))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights)], ["slot", "weight"])


def _slots_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_groups(batch):
            row, slot = feature_slots(texts)
            both = np.unique(row << SLOT_BITS | slot)
            row, slot = both >> SLOT_BITS, (both & ((1 << SLOT_BITS) - 1)).astype("<i4")
            own = np.split(slot, np.searchsorted(row, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    batch.column(2).slice(first, len(texts)),
                    pa.array([x.tobytes() for x in own], pa.binary()),
                ],
                ["doc_id", "label", "slots"],
            )


def learn(
    docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a model of ``label``, fitted on about ``sample_rows`` texts."""
    sample = labelled_texts(docs, labels, label, learn_from, sample_rows)
    slots = sample.mapInArrow(_slots_of_texts, "doc_id long, label int, slots binary")
    fitted = slots.repartition(1).sortWithinPartitions("doc_id", "slots")
    found = fitted.mapInArrow(_fit, "slot long, weight double").toPandas()
    return found.slot.to_numpy(), found.weight.to_numpy()


@lru_cache(maxsize=1)
def _dense(slots: bytes, weights: bytes) -> np.ndarray:
    dense = np.zeros(1 << SLOT_BITS)
    dense[np.frombuffer(slots, np.int64)] = np.frombuffer(weights)
    return dense


def _score(
    batches: Iterator[pa.RecordBatch], slots: bytes, weights: bytes
) -> Iterator[pa.RecordBatch]:
    dense = _dense(slots, weights)
    for batch in batches:
        for first, texts in text_groups(batch):
            row, slot = feature_slots(texts)
            weighs = dense[slot] != 0
            both = np.unique(row[weighs] << SLOT_BITS | slot[weighs])
            total = np.bincount(
                both >> SLOT_BITS, dense[both & ((1 << SLOT_BITS) - 1)], minlength=len(texts)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))),
                ],
                ["doc_id", "score"],
            )


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 12_000
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row of ``docs``.

    The model learns ``labels.toxic`` from about ``sample_rows`` rows for which ``learn_from``,
    a condition on ``doc_id``, holds. Null and empty texts get the score of a text without
    words, repeated rows a score each. Without labels every score is 0.5. No rows give no rows.
    """
    slots, weights = learn(docs, labels, "toxic", learn_from, sample_rows)
    return whole_texts(docs).mapInArrow(
        partial(_score, slots=slots.astype(np.int64).tobytes(), weights=weights.astype(float).tobytes()),
        "doc_id long, score double",
    )
