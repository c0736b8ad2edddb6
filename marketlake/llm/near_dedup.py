"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the hashes of the
document's word shingles. Documents whose fingerprints differ in few bits are near copies.

To find them, each distinct fingerprint is split into two segments of 32 bits, and a table lists the
fingerprints by the value of either one. Of two fingerprints at most two bits apart, one segment
differs in at most one bit. So each fingerprint looks up its own segment values and their one-bit
changes, and the complete distance to every match is verified. Links make components.

A dense group of near copies can share a segment value. Such a value is divided by the other
segment, so that matches stay few and no pairs of a group are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import keep_single, text_digest, whole_texts
from marketlake.llm.components import connected_components
from marketlake.session import materialize

SEED = 42


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, lower-cased in A-Z; of all words if fewer."""
    from xxhash import xxh64_intdigest

    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    runs = zip(*(parts[i:] for i in range(min(words, len(parts)))), strict=False)
    n = max(1, len(parts) - words + 1)
    found = map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
    return np.fromiter(found, dtype=np.uint64, count=n)


def fingerprint(hashes: np.ndarray, block: int = 1 << 16) -> int:
    """The 64-bit fingerprint, as a signed number; no hashes give 0."""
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), block):
        part = hashes[start : start + block].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(shingle_hashes(text.as_py(), words)) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
        )


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""
    return whole_texts(docs).mapInArrow(
        partial(_fingerprints, words=shingle_words), "doc_id long, fingerprint long"
    )


def _changed(rows: DataFrame, name: str) -> DataFrame:
    """Every row with its segment ``name`` unchanged (``bit`` -1) and with each of its 32 bits changed."""
    changed = F.expr(f"{name} ^ if(bit < 0, 0L, shiftleft(1L, bit))")
    return rows.withColumn("bit", F.explode(F.sequence(F.lit(-1), F.lit(31)))).withColumn(name, changed)


def near_links(prints: DataFrame, crowded: int = 32) -> DataFrame:
    """Links ``(fingerprint, near)`` that connect all fingerprints at most 2 bits apart.

    ``prints`` has every distinct ``fingerprint`` once. More than ``crowded`` of them with the same
    segment value are looked up by their other segment too, which changes the cost but no link.
    """
    low, high = "fingerprint & 4294967295L", "shiftrightunsigned(fingerprint, 32)"
    entries = prints.selectExpr(
        "fingerprint",
        f"stack(2, 0, {low}, {high}, 1, {high}, {low}) as (segment, value, rest)",
    )
    key = ["segment", "value"]
    full = materialize(
        entries.groupBy(*key).count().where(F.col("count") > crowded).select(*key), "crowded-segments"
    )
    lookups = _changed(entries, "value")
    table = entries.join(full, key, "left_anti").select(*key, F.col("fingerprint").alias("near"))
    # There are 33 lookups per entry, which the planner's estimate of their size leaves out, so it
    # would send them all to every machine. The entries of each key are looked up in place instead.
    found = lookups.join(table.hint("shuffle_hash"), key).select("fingerprint", "near")

    # All entries of a value whose other segments are at most one bit from the same number are near
    # each other, so a link to the smallest of them is enough.
    both = [*key, "rest"]
    spread = _changed(entries.join(full, key, "left_semi"), "rest").select("fingerprint", *both)
    smallest = spread.groupBy(*both).agg(F.min("fingerprint").alias("near"))
    changed = lookups.where("bit >= 0").join(full, key, "left_semi").select("fingerprint", *both)
    spread = spread.unionByName(changed).join(smallest.hint("merge"), both)
    found = found.unionByName(spread.select("fingerprint", "near"))
    return found.where("near <> fingerprint and bit_count(near ^ fingerprint) <= 2")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most 2 differing bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group. Null and empty texts
    have fingerprint zero and are linked like any other; repeated rows are in one group; rows
    without a ``doc_id`` take part, and a group of only such rows has a null
    ``component_id``. No rows give no rows.
    """
    found = grouped(materialize(simhash(docs, shingle_words), "fingerprints"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def grouped(printed: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of the group."""
    prints = materialize(
        printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct"
    )
    roots = connected_components(near_links(prints.select("fingerprint")))
    rooted = materialize(
        prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest"
        ),
        "rooted",
    )
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(materialize(smallest, "components"), "root")
    groups = materialize(groups.select("fingerprint", "component_id"), "groups")
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only where their group has no other.
    """
    # Documents are told apart by id and text; those without an id sort last.
    document = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", text_digest(F.col("text")).alias("text_sha256")
    )
    printed = whole_texts(docs).select(document.alias("doc_id"), "text").mapInArrow(
        partial(_fingerprints, words=shingle_words),
        "doc_id struct<no_id: boolean, doc_id: long, text_sha256: string>, fingerprint long",
    )
    found = grouped(materialize(printed, "fingerprints"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = materialize(found.where(~kept).select("doc_id.doc_id", "doc_id.text_sha256"), "near-duplicates")
    repeated = found.where(kept).groupBy("doc_id").count().where(F.col("count") > 1)
    repeated = materialize(repeated.select("doc_id.doc_id", "doc_id.text_sha256"), "repeated-rows")
    return keep_single(docs, dropped, repeated)
