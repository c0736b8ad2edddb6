"""Removal of boilerplate lines, found by the number of distinct sites that carry them.

A line that many sites share is a notice, a licence or a template, not writing. Per line hash
a HyperLogLog sketch of its sites is merged by aggregation, so a very frequent line costs no
more than any other. Lines whose estimate is near the threshold get an exact count of their
distinct sites. Lines over the threshold are removed wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

ERROR = 0.1  # relative standard deviation of a sketch


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of those that ``min_sites`` or more sites have, from ``line`` and ``site``.

    Estimates from half to twice the threshold, five times the sketch's error and more, are
    settled by exact counts.
    """
    sites = F.approx_count_distinct("site", ERROR)
    estimated = materialize(
        lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites / 2),
        "line-sites",
    )
    near = estimated.where(F.col("sites") <= 2 * min_sites).select("line")
    exact = (
        lines.join(near, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    sure = estimated.where(F.col("sites") > 2 * min_sites)
    return materialize(sure.select("line").unionByName(exact.select("line")), "boilerplate")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_removed = [], [], []
        for text, numbers in zip(batch.column("text"), batch.column("numbers"), strict=True):
            text, gone = text.as_py(), set(numbers.as_py() or ())
            lines = text.split("\n")
            if gone:
                text = "\n".join(x for k, x in enumerate(lines) if k not in gone)
            texts.append(text)
            n_lines.append(len(lines))
            n_removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(n_removed)],
            ["doc_id", "text", "n_lines", "n_removed"],
        )


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Remove the lines that ``min_sites`` or more distinct values of ``site`` share.

    Returns ``doc_id``, ``text`` without these lines, ``n_lines`` (before) and ``n_removed``.
    Lines are compared without white space at their ends; blank lines always stay. A null text
    is empty; rows without a site don't count for the spread but lose such lines too. Every
    row gives a row, repeated ones as well. No rows give no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.xxhash64(F.col(site).cast("string")).alias("site"),
        F.col(site).isNotNull().alias("has_site"),
    ).withColumn("version", F.xxhash64("text"))
    lines = texts.select(
        "doc_id", "version", "site", "has_site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line <> ''")
    lines = lines.withColumn("line", F.xxhash64("line"))
    boilerplate = widespread_lines(lines.where("has_site").select("line", "site"), min_sites)
    found = lines.select("doc_id", "version", "number", "line").join(boilerplate, "line")
    found = found.groupBy("doc_id", "version").agg(F.collect_set("number").alias("numbers"))
    found = materialize(found, "lines-to-remove").select(
        F.col("doc_id").alias("id"), F.col("version").alias("of"), "numbers"
    )
    same = texts.doc_id.eqNullSafe(found.id) & (texts.version == found.of)
    return (
        texts.join(found, same, "left")
        .select("doc_id", "text", "numbers")
        .mapInArrow(_remove, "doc_id long, text string, n_lines long, n_removed long")
    )
