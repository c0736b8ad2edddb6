"""Group spelling variants: words one edit apart, found through variable-length grams.

The gram dictionary holds beginnings and ends of words, each with the number of words that
have it. A gram is kept only while many words share it: rarer ones point at so few words that
their exact number doesn't matter. That also bounds the dictionary, whatever the vocabulary.

Each word is then decomposed into a beginning and an end of the lengths that give the shortest
lists. The grams don't overlap, so one edit affects at most one of them, and every near word
is on the list of the other. The two lists are merged, and edit distance verifies each entry.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts
from marketlake.session import materialize

# Letters of Latin-1 as themselves, A-Z in lower case, all else as a space. The signs for
# multiplication and division stand among the letters and count as such.
_LETTERS = "".join(
    chr(c).lower() if chr(c).isascii() and chr(c).isalpha() else chr(c) if c >= 0xC0 else " " for c in range(256)
).encode("latin-1")

# Counts that a task gathers before it hands them on.
HELD_WORDS = 500_000
SHORTEST_GRAM = 2


def split_words(text: str) -> list[bytes]:
    """The runs of Latin letters in ``text``, with A-Z in lower case, in Latin-1."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in held.items() if len(word) >= least_length]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"]
        )

    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(1):
            held.update(split_words(text.as_py()))
            if len(held) >= HELD_WORDS:
                yield rows()
                held.clear()
    yield rows()


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are runs of letters A-Z and U+00C0 to U+00FF, of which A-Z are lower-cased. Those
    shorter than ``least_length`` or rarer than ``least_count`` go.
    """
    counted = whole_texts(docs).mapInArrow(partial(_count, least_length=least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, entries: int = 50_000) -> tuple[dict[str, int], int]:
    """Beginnings (``^...``) and ends (``...$``) of words with the number of words that have them.

    Kept are grams that more than one in ``entries`` words have, so there are at most
    ``entries`` of each length and side. Returns the largest number of words of any other
    gram as well.
    """
    longest = F.length("word") - SHORTEST_GRAM
    sizes = words.where(longest >= SHORTEST_GRAM).select(
        "word", F.explode(F.sequence(F.lit(SHORTEST_GRAM), longest)).alias("size")
    )
    sides = F.array(F.expr("concat('^', left(word, size))"), F.expr("concat(right(word, size), '$')"))
    rare = max(1, words.count() // entries)
    counts = sizes.select(F.explode(sides).alias("gram")).groupBy("gram").count()
    return {row.gram: row["count"] for row in counts.where(F.col("count") > rare).collect()}, rare


def _decompose(
    batches: Iterator[pa.RecordBatch], grams: dict[str, int], rare: int
) -> Iterator[pa.RecordBatch]:
    """The two grams of each word; the second row names the first one, whose list is merged already."""
    for batch in batches:
        rows = []
        for word in batch.column(0).to_pylist():
            split = min(
                range(SHORTEST_GRAM, len(word) - SHORTEST_GRAM + 1),
                key=lambda i: grams.get(f"^{word[:i]}", rare) + grams.get(f"{word[i:]}$", rare),
            )
            rows += [(word, f"^{word[:split]}", None), (word, f"{word[split:]}$", word[:split])]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.string()) for column in columns], ["word", "gram", "merged"]
        )


def near_words(words: DataFrame, entries: int = 50_000) -> DataFrame:
    """Every pair ``(word, near, near_n)`` of words that differ by one inserted, deleted or replaced letter.

    ``words`` has each ``word``, of four letters at least, once with its ``n``. Each pair is
    returned both ways.
    """
    grams, rare = frequent_grams(words, entries)
    looked_up = words.select("word").mapInArrow(
        partial(_decompose, grams=grams, rare=rare), "word string, gram string, merged string"
    )
    length = F.length("word")
    looked_up = looked_up.withColumn("length", F.explode(F.array(length - 1, length, length + 1)))
    # A near word may be one letter longer or shorter, and so may the part that the edit affects.
    size = F.explode(F.sequence(F.lit(SHORTEST_GRAM), length - SHORTEST_GRAM + 1)).alias("size")
    sides = F.array(F.expr("concat('^', left(near, size))"), F.expr("concat(right(near, size), '$')"))
    index = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), length.alias("length"), size)
    index = index.select("near", "near_n", "length", F.explode(sides).alias("gram"))
    new = F.col("merged").isNull() | ~F.col("near").startswith(F.col("merged"))
    return (
        index.hint("merge")
        .join(looked_up, ["gram", "length"])
        .where(new & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "near", "near_n")
    )


def spelling_variants(words: DataFrame, times: int = 5, entries: int = 50_000) -> DataFrame:
    """Name the usual spelling of every word in ``words`` (``word``, ``n``).

    A word's form is its most frequent near word (of several, the first in code-point order),
    if that occurs at least ``times`` as often as the word; see :func:`near_words`. Returns per
    word ``word``, ``form`` (null if none), ``root`` (the last word on the way from form to
    form, or the word itself), ``n``, ``n_near`` (its near words) and ``form_n`` (the form's
    ``n``). No words give no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words, entries).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word. Each round doubles the steps taken.

    A form is several times as frequent as its word, so there are no loops and few steps.
    """
    steps = materialize(steps, "steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(onward, "root", "left"), "steps")
        if joined.where("further is not null").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
