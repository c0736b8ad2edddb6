"""Documents that share most of their word shingles, by adaptive multi-match prefixes.

Two sets that overlap by so much must share at least ``m`` shingles among the first few of
each, in any order common to all sets. The join looks only at such prefixes:

1. In hash order, the prefixes show which documents share enough with any other document.
   Shared shingles are marked in a bitmap of fixed size. Where a corpus has more of them than
   the bitmap has bits, more documents pass this step than need to, and none is lost.
2. The sets that pass put their rarest shingles first. Each lengthens its prefix as long as
   that lowers its estimated cost: a longer prefix meets more documents, but a partner has to
   match it more often before the whole sets are compared.
3. Within a shingle's list, all sets are first compared with one of them, the one with the
   fewest shingles of its own. That joins a group of near copies without forming its pairs.
   Then only sets that aren't joined yet meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import whole_texts
from marketlake.llm.components import connected_components
from marketlake.llm.near_dedup import SEED, shingle_hashes
from marketlake.session import materialize

# Shingles that a task gathers before it hands them on.
HELD_SHINGLES = 1_000_000
# Meeting a set on a shingle's list costs as much as comparing so many of its shingles.
MEETING_COST = 20

MARKED_SET = "doc_id long, n_shingles long, set_id long, shingles array<long>"


def least_overlap(n, percent: int):
    """The fewest shingles that a set of ``n`` shares with any set it links to."""
    return -(-percent * n // 100)


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id.as_py(), np.unique(shingle_hashes(text.as_py(), words)).astype(np.uint64)


def _first_shingles(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    held, size = [np.empty(0, dtype=np.uint64)], 0
    for _, shingles in _shingle_sets(batches, words):
        n = len(shingles)
        held.append(shingles[: n - least_overlap(n, percent) + max(1, n // 10)])
        size += len(held[-1])
        if size >= HELD_SHINGLES:
            yield rows()
            held, size = held[:1], 0
    yield rows()


def shared_bitmap(docs: DataFrame, words: int, percent: int, bits: int) -> np.ndarray:
    """A bitmap of the shingles that several documents have among the first in hash order."""
    first = docs.mapInArrow(partial(_first_shingles, words=words, percent=percent), "shingle long, n long")
    shared = first.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.pmod("shingle", F.lit(bits)) + 1
    parts = shared.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("part")
    )
    bitmap = np.zeros((bits >> 15, 1 << 12), dtype=np.uint8)
    for row in parts.collect():
        bitmap[row.bucket - 1] = np.frombuffer(row.part, np.uint8)
    return bitmap.ravel()


def _mark(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Every document's set, with its shingles if other documents share enough of them.

    Of equal sets in a task only the first keeps its shingles.
    """
    from xxhash import xxh64_intdigest

    def rows() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id", "shingles"])

    held, size, seen = [], 0, set()
    for doc_id, shingles in _shingle_sets(batches, words):
        n = len(shingles)
        set_id = np.uint64(xxh64_intdigest(shingles.tobytes(), SEED)).view(np.int64).item() if n else None
        overlap, kept = least_overlap(n, percent), None
        if n and set_id not in seen:
            first = shingles[: n - overlap + max(1, n // 10)].view(np.int64) % (8 * len(bitmap))
            if np.count_nonzero(bitmap[first >> 3] >> (first & 7).astype(np.uint8) & 1) >= max(1, overlap // 10):
                seen.add(set_id)
                kept = shingles.view(np.int64)
        held.append((doc_id, n, set_id, kept))
        size += 10 + (0 if kept is None else n)
        if size >= HELD_SHINGLES:
            yield rows()
            held, size = [], 0
    yield rows()


def _adapt(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Choose each set's prefix and how many of its shingles a partner must match."""
    names = ["shingle", "set_id", "n", "own", "matches"]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in names]
        for row in range(batch.num_rows):
            set_id, n = batch.column("set_id")[row].as_py(), batch.column("n")[row].as_py()
            shared = batch.column("shared").slice(row, 1).flatten()
            lists, shingles = shared.field(0).to_numpy(), shared.field(1).to_numpy()
            shortest = len(lists) - least_overlap(n, percent)
            if shortest < 0:
                continue  # too many shingles of its own to link to any set
            order = np.lexsort((shingles, lists))
            matches = np.arange(1, max(1, n // 10) + 1)
            met = np.cumsum(lists[order])[shortest + matches - 1]
            best = int(matches[np.argmin(met * (MEETING_COST + n / matches))])
            prefix = shingles[order[: shortest + best]]
            fixed = (np.full(len(prefix), x, dtype=np.int64) for x in (set_id, n, n - len(lists), best))
            for column, values in zip(columns, (prefix, *fixed), strict=True):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns], names)


def adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``set_id``, ``n``, ``own`` (shingles that no other set has) and ``matches``.

    Two sets that link have at least the lesser of their ``matches`` shingles in common here.
    """
    shingles = sets.select("set_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    lists = materialize(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shared")
    shared = F.collect_list(F.struct("sets", "shingle")).alias("shared")
    found = shingles.join(lists.hint("merge"), "shingle").groupBy("set_id", "n").agg(shared)
    return found.mapInArrow(
        partial(_adapt, percent=percent), "shingle long, set_id long, n long, own long, matches long"
    )


def _can_link(n_a: Column, own_a: Column, n_b: Column, own_b: Column, percent: int) -> Column:
    """Whether two sets could link, given their sizes and how many shingles no other set has."""
    return (100 + percent) * F.least(n_a - own_a, n_b - own_b) >= percent * (n_a + n_b)


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set ids with both sizes, how many shingles are ``common``, and ``only_a``."""
    sides = {x: sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab"}
    sizes = [F.size(f"of_{x}").cast("long").alias(f"n_{x}") for x in "ab"]
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("common")
    return pairs.join(sides["a"], "a").join(sides["b"], "b").select(
        "a", "b", *sizes, common, F.array_except("of_a", "of_b").alias("only_a")
    )


def _linked(percent: int) -> Column:
    return (100 + percent) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b"))


def near_set_links(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links ``(a, b)`` that connect all sets whose overlap is ``percent`` of their union.

    ``sets`` has each ``set_id`` once with its distinct ``shingles``. Sets that are connected
    already get no further links.
    """
    prefixes = materialize(adaptive_prefixes(sets, percent), "prefixes")
    hub = F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "set_id", "n", "own")).alias("hub")
    hubs = materialize(prefixes.groupBy("shingle").agg(hub, F.count("*").alias("sets")).where("sets > 1"), "hubs")
    near_hub = prefixes.join(hubs, "shingle").where(
        (F.col("set_id") != F.col("hub.set_id"))
        & _can_link(F.col("n"), F.col("own"), F.col("hub.n"), F.col("hub.own"), percent)
    )
    pairs = near_hub.select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct()
    compared = materialize(overlaps(materialize(pairs, "hub-pairs"), sets), "hub-overlaps")
    links = compared.where(_linked(percent)).select("a", "b")
    # Of several hubs, each set takes the one that most sets were compared with.
    busy = compared.groupBy("b").agg(F.count("*").alias("sets"))
    busiest = F.max_by(F.struct(F.col("b").alias("hub"), "common", "only_a"), F.struct("sets", "b")).alias("busiest")
    hubs_of = compared.join(busy, "b").groupBy(F.col("a").alias("set_id")).agg(busiest).select("set_id", "busiest.*")
    rest = unjoined_pairs(prefixes, connected_components(links), materialize(hubs_of, "hubs-of-sets"), percent)
    found = overlaps(materialize(rest.distinct(), "pairs"), sets).where(_linked(percent))
    return links.unionByName(found.select("a", "b"))


def unjoined_pairs(prefixes: DataFrame, joined: DataFrame, hubs_of: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` with enough matches whose sets have different roots in ``joined``.

    On each list only sets outside its largest component look for partners, so the members of
    a large component don't meet each other. ``hubs_of`` has sets' overlap ``common`` with
    a ``hub`` and their shingles that it lacks. Two sets of one hub whose overlaps with it
    are too small to link them must share one of those as well, so they meet on these few.
    """
    rooted = prefixes.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id")).join(hubs_of.drop("only_a"), "set_id", "left")
    rooted = rooted.withColumn("hub", F.coalesce("hub", "set_id")).withColumn("common", F.coalesce("common", "n"))
    others = F.greatest(F.col("n") - F.col("own") - F.col("common"), F.lit(0))
    rooted = materialize(rooted.withColumn("others", others), "rooted")
    parts = rooted.groupBy("shingle", "root").agg(F.count("*").alias("sets"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("sets", "root")).alias("largest"), F.count("*").alias("parts"))
    largest = materialize(largest.where("parts > 1").select("shingle", F.col("largest.root").alias("largest")), "largest")
    mixed = materialize(rooted.join(largest, "shingle"), "mixed")
    a = mixed.where("root <> largest").drop("largest")
    a = a.withColumnsRenamed({x: f"{x}_a" for x in a.columns if x != "shingle"})
    enough = (100 + percent) * F.least("common_a", "common") >= percent * (F.col("n_a") + F.col("n"))
    met = a.join(mixed, "shingle").where(
        (F.col("root_a") != F.col("root"))
        & ((F.col("root") == F.col("largest")) | (F.col("set_id_a") < F.col("set_id")))
        & _can_link(F.col("n_a"), F.col("own_a"), F.col("n"), F.col("own"), percent)
        & ((F.col("hub_a") != F.col("hub")) | enough)
    )
    matched = (
        met.groupBy(F.least("set_id_a", "set_id").alias("a"), F.greatest("set_id_a", "set_id").alias("b"))
        .agg(F.count("*").alias("met"), F.min(F.least("matches_a", "matches")).alias("needed"))
        .where("met >= needed")
        .select("a", "b")
    )
    described = rooted.select("set_id", "n", "root", "others").distinct()
    beside = hubs_of.join(described, "set_id").withColumn("shingle", F.explode("only_a")).drop("only_a")
    beside = materialize(beside, "beside-hubs")
    other = beside.withColumnsRenamed({x: f"{x}_a" for x in beside.columns if x not in ("hub", "shingle")})
    most = F.least("common_a", "common") + F.least("others_a", "others")
    siblings = other.join(beside, ["hub", "shingle"]).where(
        (F.col("set_id_a") < F.col("set_id"))
        & (F.col("root_a") != F.col("root"))
        & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n")))
    )
    return matched.unionByName(siblings.select(F.col("set_id_a").alias("a"), F.col("set_id").alias("b")))


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, filter_bits: int = 1 << 26
) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` common shingles.

    A document's set holds its distinct runs of ``shingle_words`` words, with A-Z lower-cased;
    all its words if there are fewer. Two documents link if ``percent`` of the union of their
    sets is in both.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest ``doc_id`` that links lead to. Texts that are null or have no
    words link to nothing. Repeated rows are in one group; rows without a ``doc_id`` take part,
    and a group of only such rows has a null ``component_id``. No rows give no rows.

    ``filter_bits`` (a multiple of 32768) is the size of a bitmap that every executor holds.
    Shingles and sets are told apart by 64-bit hashes.
    """
    texts = whole_texts(docs)
    bitmap = shared_bitmap(texts, shingle_words, percent, filter_bits)
    marked = texts.mapInArrow(
        partial(_mark, words=shingle_words, percent=percent, bitmap=bitmap), MARKED_SET
    )
    marked = materialize(marked, "shingle-sets")
    sets = marked.where("shingles is not null").select("set_id", "shingles").dropDuplicates(["set_id"])
    roots = connected_components(near_set_links(materialize(sets, "distinct-sets"), percent))
    classes = marked.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    rooted = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = materialize(rooted.withColumn("root", F.coalesce("root", "set_id")), "rooted-sets")
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = materialize(rooted.join(materialize(smallest, "components"), "root"), "set-groups")
    return marked.join(groups.select("set_id", "component_id"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
