"""Vector clusters, similar documents and spelling variants against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from marketlake.llm import clustering, jaccard_join, spelling


def _roots(nodes, links) -> dict:
    root = {x: x for x in nodes}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_clusters_are_those_of_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 50)
    draw = np.random.default_rng(3)
    vectors = [(int(k), v.tolist(), "x", 1.5) for k, v in enumerate(draw.normal(0, 0.3, (150, 5)))]
    vectors += [vectors[3], (None, [0.1] * 5, "x", 0.0)]
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    schema = "vec_id long, embedding array<double>, cluster string, distance double"
    frame = spark.createDataFrame(vectors + [(k, v, None, None) for k, v in odd], schema).repartition(3)
    found = clustering.cluster_vectors(frame, k=7, rounds=3, dims=5, width=2).collect()

    whole = clustering.whole_vectors(frame, dims=5)
    centroids = np.array(clustering.first_centroids(whole, 7, seed=2))
    points = [(r.vec_id, np.array(r.vector)) for r in whole.collect()]
    values = np.array([v for _, v in points])
    assert sorted(map(tuple, values)) == sorted(tuple(np.floor(256 * np.array(v))) for _, v, *_ in vectors)
    for _ in range(4):
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        last = centroids.copy()
        for c in set(nearest):
            centroids[c] = values[nearest == c].sum(axis=0) // (nearest == c).sum()
    sums = Counter()
    for c, d in zip(nearest, distances.min(axis=1), strict=True):
        sums[int(c)] += int(d)
    expected = [
        (i, int(c), int(d), sums[int(c)], sum(sums.values()), last[c].tolist())
        for (i, _), c, d in zip(points, nearest, distances.min(axis=1), strict=True)
    ]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert clustering.cluster_vectors(frame.limit(0), dims=5).count() == 0
    assert clustering.cluster_vectors(frame.where("vec_id < 2"), dims=5).count() == 2  # fewer than clusters


def _shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def _expected_groups(docs: list[tuple]) -> list[tuple]:
    sets = [_shingles(text) for _, text, *_ in docs]
    pairs = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _roots(range(len(docs)), pairs)
    smallest = {}
    for k, doc in enumerate(docs):
        if doc[0] is not None:
            smallest[root[k]] = min(smallest.get(root[k], doc[0]), doc[0])
    return sorted(((doc[0], len(sets[k]), smallest.get(root[k])) for k, doc in enumerate(docs)), key=str)


def test_similar_documents_are_all_linked(spark):
    draw = random.Random(9)
    notice = [f"notice{k}" for k in range(25)]  # a passage that many documents share
    docs, base = [], [f"w{draw.randrange(300)}" for _ in range(90)]
    for k in range(260):
        if k % 3 == 0:  # a large group around one text, with edits that several copies share
            words = list(base)
            for _ in range(draw.randrange(5)):
                at = draw.randrange(90)
                words[at] = f"edit{at}" if draw.random() < 0.5 else f"own{k}"
        elif k % 3 == 1 and docs:
            words = docs[draw.randrange(len(docs))][1].split()
            words = words[draw.randrange(3) :] + ["more"] * draw.randrange(4)
        else:
            words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 3, 5, 8, 40]))] + notice
        docs.append((k, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for bits in (1 << 15, 1 << 20):
        found = jaccard_join.similar_documents(frame, filter_bits=bits).collect()
        assert sorted(map(tuple, found), key=str) == _expected_groups(docs)


def test_similar_documents_take_odd_rows(spark, odd_docs):
    rows = [tuple(row) for row in odd_docs.collect()]
    found = jaccard_join.similar_documents(odd_docs).collect()
    assert sorted(map(tuple, found), key=str) == _expected_groups(rows)
    assert jaccard_join.similar_documents(odd_docs.limit(0)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) == 1:
        return any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1


def test_spelling_variants_have_their_usual_form(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice(["an", "tion", "é", "ber", "o", "ÿ"]) for _ in range(4)) for _ in range(150)}
    words |= {w[:k] + draw.choice(["", "x", "o"]) + w[k + 1 :] for w in list(words) for k in (0, 2, len(w) - 1)}
    counts = {w: draw.choice([5, 6, 25, 30, 150, 4000]) for w in words if len(w) >= 6}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    for entries in (2, 50_000):  # a short dictionary and one with every gram
        found = spelling.spelling_variants(frame, entries=entries).collect()
        expected = [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]
        assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[0])
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark, odd_docs):
    assert spelling.split_words("ÀB-c×D 漢eĀf_É") == [x.encode("latin-1") for x in ("Àb", "c×d", "e", "f", "É")]
    found = {r.word: r.n for r in spelling.count_words(odd_docs, least_length=4, least_count=2).collect()}
    assert found == {"over": 4, "hill": 4, "away": 4, "mill": 4, "stands": 4, "word": 30_000}
    assert spelling.count_words(odd_docs.limit(0)).count() == 0
