"""Exact copies, near copies and benchmark overlap against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import decontaminate, exact_dedup, near_dedup
from marketlake.llm.components import connected_components


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture()
def index(spark):
    with exact_dedup.single_use_index(spark) as name:
        yield name
    assert not spark.catalog.tableExists(name)


def test_exact_copies_keep_the_largest_id_and_the_index_grows(spark, odd_docs, index):
    rows = exact_dedup.deduplicate(odd_docs, index, buckets=4).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == 10  # the repeated row gives one row
    assert (found[0].keep_id, found[1].keep_id, found[1].group_size) == (1, 1, 2)
    assert (found[3].keep_id, found[3].group_size, found[3].kept, found[4].kept) == (4, 3, False, True)
    assert found[8].text_sha256 == hashlib.sha256(b"one").hexdigest()
    later = spark.createDataFrame([(20, "one"), (21, "new"), (22, "new")], "doc_id long, text string")
    found = _by_id(exact_dedup.deduplicate(later, index, buckets=4))
    assert [(found[k].keep_id, found[k].kept) for k in (20, 21, 22)] == [(8, False), (22, False), (22, True)]
    assert spark.table(index).count() == spark.table(index).select("digest").distinct().count()
    assert exact_dedup.deduplicate(later.limit(0), index, buckets=4).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 400)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    links += [(5, 5), (8, 9), (9, 8)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(links + [(None, 3)], "a long, b long").repartition(5)
    found = {row.node: row.root for row in connected_components(frame).collect()}
    assert found == {x: r for x, r in root.items() if x != 5}


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_links_reach_every_fingerprint_within_two_bits(spark, crowded):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0}
    prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for p in list(prints) for _ in range(4)}
    # A dense group, whose members share one half or differ in it by a bit.
    dense = draw.getrandbits(64)
    prints |= {dense ^ draw.getrandbits(4) ^ (draw.getrandbits(3) << 40) for _ in range(60)}
    signed = np.array(sorted(prints), dtype=np.uint64).astype(np.int64).tolist()
    links = near_dedup.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), crowded)
    assert links.where("bit_count(fingerprint ^ near) > 2").isEmpty()
    found = {row.node: row.root for row in connected_components(links).collect()}
    root = {x: x for x in signed}
    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() in (1, 2)]
    while any(root[a] != root[b] for a, b in near):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    assert all(found.get(x, x) == root[x] for x in signed)


def test_lookups_are_not_sent_to_every_machine(spark):
    prints = spark.range(1000).selectExpr("xxhash64(id) as fingerprint")
    plan = near_dedup.near_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert re.search("ShuffledHashJoin .*Inner", plan)
    assert not re.search("BroadcastHashJoin .*Inner", plan)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == odd_docs.count()
    assert [found[k].component_id for k in (0, 1, 2, 3, 4)] == [0, 0, 0, 3, 3]
    assert found[1].fingerprint == "0" * 16 and found[None].component_id is None
    kept = {row.doc_id for row in near_dedup.keep_one_per_group(odd_docs).collect()}
    assert {0, 3, None} <= kept and not {1, 2, 4} & kept
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_benchmark_overlap_equals_brute_force(spark):
    draw = random.Random(5)
    vocabulary = ["ab", "cd", "ef", "gh"]

    def text(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    for shortest in (10, 3, 1):
        items = [(k, text(draw.randint(shortest, 14))) for k in range(6)] + [(7, None), (8, "?!"), (None, text(12))]
        docs = [(k, text(draw.randint(0, 60)).upper()) for k in range(40)]
        docs += [(40, None), (41, f"x, {items[0][1]}. y")]
        found = _by_id(
            decontaminate.benchmark_overlap(
                spark.createDataFrame(docs, "doc_id long, text string"),
                spark.createDataFrame(items, "item_id long, text string"),
            ).withColumn("n_hit", decontaminate.words_hit(F.col("hits")))
        )
        for doc_id, own in docs:
            words, hit, ids = re.findall(r"[a-z0-9]+", (own or "").lower()), set(), set()
            for item_id, item in items:
                wanted = re.findall(r"[a-z0-9]+", (item or "").lower())
                n = min(10, len(wanted))
                for i in range(len(wanted) - n + 1) if n else ():
                    for j in range(len(words) - n + 1):
                        if words[j : j + n] == wanted[i : i + n]:
                            hit |= {*range(j, j + n)}
                            ids |= {str(item_id)} - {"None"}
            row = found[doc_id]
            assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))


def test_overlap_of_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "the old mill stands")], "item_id long, text string")
    kept = {row.doc_id for row in decontaminate.keep_clean(odd_docs, items).collect()}
    assert kept == {0, 1, 2, 6, 7, 8, None}
    assert decontaminate.keep_clean(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontaminate.benchmark_overlap(odd_docs.limit(0), items).count() == 0


def test_stages_tell_documents_apart_by_id_and_text(spark, index):
    # Made-up texts. Ids repeat with equal and with other texts, or are missing.
    mill, hill, fox = "The old mill stands by the river", "Far over the hill it rains", "A red fox runs home"
    rows = [(1, mill), (1, mill), (1, hill), (2, mill), (None, mill), (None, fox), (None, fox), (3, None), (3, "")]
    docs = spark.createDataFrame([(*row, "site") for row in rows], "doc_id long, text string, source string")

    def kept(found):
        assert found.columns == docs.columns
        return sorted((r.doc_id or 0, r.text or "") for r in found.collect())

    distinct = [(0, fox), (1, hill), (2, mill), (3, "")]
    assert kept(exact_dedup.keep_distinct_texts(docs, index)) == distinct
    assert kept(near_dedup.keep_one_per_group(docs)) == [(0, fox), (1, hill), (1, mill), (3, "")]
    items = spark.createDataFrame([(1, "old mill stands"), (2, "red fox runs")], "item_id long, text string")
    assert kept(decontaminate.keep_clean(docs, items)) == [(1, hill), (3, ""), (3, "")]
