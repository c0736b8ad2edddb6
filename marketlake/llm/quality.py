"""Document quality by Bradley-Terry ranking.

A document's score is a weighted sum of simple measures of its text. The weights are learned
from pairs of a good and a bad document: the chance that the good one wins is the logistic
function of the difference of their scores. The score with the fewest errors then parts good
from bad.

Every labelled document takes part. Documents are dealt to small groups, within which good ones
meet bad ones; the pairs stay distributed, and only sums over them reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts
from marketlake.session import materialize

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": b".,;:?'\"-()",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "line": b"\n",
    "space": b" \t\r",
}
_KIND = np.full(256, len(_KINDS))
for _k, _members in enumerate(_KINDS.values()):
    _KIND[list(_members)] = _k
MEASURES = [*_KINDS, "other", "word_length", "distinct", "repeated_line", "short_words", "length"]


def measure(text: str) -> np.ndarray:
    """The measures of one text, in the order of ``MEASURES``."""
    raw = text.encode("utf-8", "surrogatepass")
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, bytes_of, minlength=len(_KINDS) + 1) / max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    lines = [x for x in raw.split(b"\n") if x]
    # A long text repeats more words than a short one; the exponent evens that out.
    distinct = len(set(words)) / n**0.9
    more = [
        min(len(raw) / n, 50.0) / 10,
        distinct,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(len(w) < 4 for w in words) / n,
        np.log1p(len(words)) / 10,
    ]
    return np.concatenate([np.sqrt(kinds), more])


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(text.as_py()).tolist() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "measures"]
        )


def measured_labels(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``label`` and ``measures`` of every document that can be learned from.

    Of an id's contradicting labels the larger counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn_from)
    known = known.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    # Texts are measured where they lie; only the measures are shuffled.
    measures = whole_texts(docs).where(learn_from).mapInArrow(_measures, "doc_id long, measures array<double>")
    return measures.join(known, "doc_id").select("doc_id", "label", "measures")


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))


def _meet(group: pa.Table, rounds: int) -> pa.Table:
    """In each round every document of the group meets one of the other kind."""
    group = group.sort_by("doc_id")
    x, label = _matrix(group["measures"]), group["label"].to_numpy()
    good, bad = x[label == 1], x[label == 0]
    draw, found = np.random.default_rng(0), [np.empty((0, len(MEASURES)))]
    if len(good) and len(bad):
        turn = np.arange(max(len(good), len(bad)))
        for _ in range(rounds):
            found.append(
                good[draw.permutation(len(good))[turn % len(good)]] - bad[draw.permutation(len(bad))[turn % len(bad)]]
            )
    flat = np.concatenate(found)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * len(MEASURES)
    return pa.table({"lead": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.reshape(-1)))})


def meetings(measured: DataFrame, good: int, bad: int, group_rows: int = 500, least: int = 100_000) -> DataFrame:
    """Pairs of a good and a bad document, as the ``lead`` of the good one in every measure.

    There are about ``least`` pairs or more, and every document is in two at least. A group has
    about ``group_rows`` documents of each kind: where one kind is rare, its documents take part
    in several groups.
    """
    rare, common = min(good, bad), max(good, bad)
    groups = max(1, rare // group_rows)
    parts = -(-common // (groups * group_rows))
    one_part = F.array(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)))
    all_parts = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    dealt = measured.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).withColumn(
        "part", F.explode(F.when(F.col("label") == int(good <= bad), all_parts).otherwise(one_part))
    )
    rounds = max(2, -(-least // common))

    def meet(group: pa.Table) -> pa.Table:
        return _meet(group, rounds)

    return dealt.groupBy("group", "part").applyInArrow(meet, "lead array<double>")


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of a task's pairs, and the slope and bend of their log-likelihood."""
    d = len(weights)
    total = np.zeros(1 + d + d * d)
    for batch in batches:
        x = _matrix(batch.column(0))
        wins = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (wins * (1 - wins))[:, None]).T @ x
        total += np.concatenate([[len(x)], x.T @ (1 - wins), bend.reshape(-1)])
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])


def fit_ranking(pairs: DataFrame, penalty: float = 1e-4) -> np.ndarray:
    """Weights under which good documents beat bad ones, by Newton steps on logistic loss."""
    d = len(MEASURES)
    weights = np.zeros(d)
    for _ in range(15):
        rows = pairs.mapInArrow(partial(_sums, weights=weights), "sums array<double>").collect()
        total = np.sum([row.sums for row in rows], axis=0)
        slope = total[1 : d + 1] / total[0] - penalty * weights
        bend = total[d + 1 :].reshape(d, d) / total[0] + penalty * np.eye(d)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _steps(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = np.floor(1000 * np.clip(_matrix(batch.column(1)) @ weights, -100, 100)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(steps)], ["label", "step"])


def best_cut(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that parts ``good`` from ``bad`` with the fewest errors.

    These are the numbers of documents at each of the ascending ``steps``, thousandths of a score.
    """
    # Errors if the k lowest steps are bad: good ones among them and bad ones above.
    errors = np.concatenate([[0], np.cumsum(good)]) + bad.sum() - np.concatenate([[0], np.cumsum(bad)])
    cuts = (np.concatenate([[steps[0]], steps + 1]) + np.concatenate([steps, [steps[-1] + 1]])) / 2000
    best = cuts[errors == errors.min()]
    return float(best[len(best) // 2])


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column) -> tuple[np.ndarray, float]:
    """Weights of the measures and the score that parts good from bad, from all labelled documents."""
    measured = materialize(measured_labels(docs, labels, learn_from), "measured-texts")
    count = {row.label: row["count"] for row in measured.groupBy("label").count().collect()}
    if len(count) < 2:
        return np.zeros(len(MEASURES)), 0.0
    weights = fit_ranking(materialize(meetings(measured, count[1], count[0]), "meetings"))
    steps = measured.select("label", "measures").mapInArrow(partial(_steps, weights=weights), "label int, step long")
    found = steps.groupBy("step").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    found = found.toPandas().sort_values("step")  # at most 200,001 steps
    return weights, best_cut(found.step.to_numpy(), found.good.to_numpy(), found.bad.to_numpy())


def score(text: Column, weights: np.ndarray, middle: float) -> Column:
    """The chance, from 0 to 1, that a text beats one at the threshold."""

    def batch(texts: pd.Series) -> pd.Series:
        total = np.array([measure(text or "") @ weights for text in texts], dtype=float) - middle
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.pandas_udf(batch, "double")(text)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, 0.5 or more: good) of every row of ``docs``.

    The ranking learns ``labels.quality`` from all rows for which ``learn_from``, a condition on
    ``doc_id``, holds. Null and empty texts get the score of a
    text without words, repeated rows a score each. Without labels of both kinds every score
    is 0.5. No rows give no rows.
    """
    weights, middle = learn(docs, labels, learn_from)
    texts = whole_texts(docs)
    return texts.select("doc_id", score(F.col("text"), weights, middle).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` finds good, with all their columns."""
    weights, middle = learn(docs, labels, learn_from)
    return docs.where(score(docs["text"].cast("string"), weights, middle) >= 0.5)
