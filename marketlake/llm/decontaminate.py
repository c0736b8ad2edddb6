"""Benchmark decontamination by a broadcast set of word n-grams.

Benchmark texts are small, so their distinct windows of ten words go to every executor as a
hash set. A document is cut into words once. Any window of ten words holds a whole aligned
run of five, so the document is scanned in such runs, one for every five words: where a run
is part of a benchmark window, the windows around it are looked up in the set, and equal words
verify the hit. Only hits and one row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import lower_ascii, whole_texts
from marketlake.session import materialize

# What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text, lower-cased in A-Z and joined by single spaces."""
    return F.trim(F.regexp_replace(lower_ascii(text), SEPARATORS, " "))


def count_words(plain: Column) -> Column:
    spaces = F.length(plain) - F.length(F.replace(plain, F.lit(" ")))
    return F.when(plain == "", 0).otherwise(spaces + 1).cast("long")


def windows(plain: Column, length: Column | int) -> Column:
    """Structs of ``start`` (from 1) and ``window`` for every ``length`` consecutive words."""
    words = F.split(plain, " ")
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(
            i.alias("start"), F.array_join(F.slice(words, i, length), " ").alias("window")
        ),
    )


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Every distinct window of the items: ``window``, its ``length`` and ``item_ids``.

    An item with fewer words than ``length`` is one window; an item without words has none.
    """
    plain = benchmark.select("item_id", plain_words(F.coalesce("text", F.lit(""))).alias("plain"))
    cut = plain.withColumn("length", F.least(count_words(F.col("plain")).cast("int"), F.lit(length)))
    found = cut.where("length > 0").select(
        "item_id", "length", F.explode(windows(F.col("plain"), F.col("length"))).alias("at")
    )
    return found.groupBy(F.col("at.window").alias("window"), "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, max_windows: int = 2_000_000
) -> DataFrame:
    """How much of each document lies in windows of ``length`` words of benchmark items.

    Returns ``doc_id``, ``n_words``, ``hits`` (structs of ``start``, from 1, and ``length`` of
    each window found) and ``item_ids`` (sorted as strings). A null or empty text has no
    words. Rows that repeat both id and text give one row. Items without an id mark words but
    are not listed. An empty benchmark hits nothing.

    The benchmark's windows are broadcast, about 200 bytes each. More than ``max_windows``
    raise an error: pass such a benchmark in parts.
    """
    wanted = materialize(benchmark_windows(benchmark, length), "benchmark-windows")
    n, lengths = wanted.agg(F.count("*"), F.collect_set("length")).first()
    if n > max_windows:
        raise ValueError(f"the benchmark has {n} windows; at most {max_windows} can be broadcast")
    # A window of k words holds a whole aligned run of (k + 1) // 2.
    run = (min(lengths, default=length) + 1) // 2
    runs = wanted.select(F.explode(windows(F.col("window"), run)["window"]).alias("run")).distinct()
    scanned = whole_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), plain_words(F.col("text")).alias("plain")
    )
    scanned = scanned.select(
        "doc_id",
        "version",
        count_words(F.col("plain")).alias("n_words"),
        F.posexplode_outer(_surroundings(F.col("plain"), run, length - run)).alias("number", "around"),
    )
    # Run number 0 always stays, to keep documents that have no hit.
    own_run = F.substring_index(F.substring_index("around", " ", length), " ", -run)
    near = (
        scanned.withColumn("run", own_run)
        .join(F.broadcast(runs.withColumn("found", F.lit(True))), "run", "left")
        .where("found or coalesce(number, 0) = 0")
    )
    entries = F.flatten(F.array(*(windows(F.col("around"), k) for k in sorted(lengths or [length]))))
    before = F.col("number") * run - (length - run)
    hits = (
        near.withColumn("at", F.explode_outer(F.when(F.col("found"), entries)))
        .select(
            "doc_id",
            "version",
            "n_words",
            (F.col("at.start") + before).alias("start"),
            F.col("at.window").alias("window"),
        )
        .join(F.broadcast(wanted), "window", "left")
    )
    hit = F.when(F.col("length").isNotNull(), F.struct("start", "length"))
    return hits.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(hit).alias("hits"),
        F.array_sort(
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")
        ).alias("item_ids"),
    )


def _surroundings(plain: Column, run: int, margin: int) -> Column:
    """For each aligned run of words, the run with ``margin`` words before and behind it.

    Words before the text's start are bars, which no benchmark text has.
    """
    rest, step = 2 * margin + run - 1, run - 1
    pattern = f"(?=([^ ]++(?: [^ ]++){{0,{rest}}}+))[^ ]++(?: [^ ]++){{0,{step}}}+"
    return F.regexp_extract_all(F.concat(F.lit("| " * margin), plain), F.lit(pattern), F.lit(1))


def words_hit(hits: Column) -> Column:
    """How many words the windows cover, each counted once."""
    covered = F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def keep_clean(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text has no window of the benchmark, with all columns."""
    overlap = benchmark_overlap(docs, benchmark, length)
    leaked = materialize(overlap.where(F.size("hits") > 0).select("doc_id", "version"), "contaminated")
    version = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    same = docs["doc_id"].cast("long").eqNullSafe(leaked["doc_id"]) & (version == leaked["version"])
    return docs.join(leaked, same, "left_anti")
