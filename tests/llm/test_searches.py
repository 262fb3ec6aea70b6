"""Clusters, licences and ranked search against brute-force versions, on small tables with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm import centroids, licenses, ranked_search

WORDS = "the cat sat on a warm mat and looked at Ärger über cat2 License mit apache".split()
VECTORS = "vec_id long, embedding array<float>, cluster string, distance int, point string"
DOCS = "doc_id long, text string, score string, n_words string, row string, key string, words string, counts int"
#: Made-up sentences that name or quote licences.
MIT = "Released under the MIT License."
GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
         "documentation files (the Software), to deal in the Software without restriction")


def _nearest(points, centres):
    distances = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for p in points]
    return [(min(range(len(d)), key=lambda i: (d[i], i)), min(d)) for d in distances]


def _clusters(rows, k, rounds, size):
    """Plain k-means on whole numbers."""
    points = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [points[i] for i in first]
    for _ in range(rounds):
        near = _nearest(points.values(), centres)
        for c in range(len(centres)):
            mine = [p for p, (n, _) in zip(points.values(), near) if n == c]
            if mine:
                centres[c] = [sum(column) // len(mine) for column in zip(*mine)]
    return dict(zip(points, _nearest(points.values(), centres))), centres


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6).round(1 if i % 2 else 4))]) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(20)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [None] * 6), (504, [float("nan")] * 6), (505, [float("inf")] * 6), (506, [0.0] * 6)]
    vectors = spark.createDataFrame([(*r, "c", 1, "p") for r in rows], VECTORS).repartition(5)
    want, centres = _clusters(rows, 8, 10, 6)
    got = centroids.cluster_vectors(vectors, dimensions=6).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    assert all(r.centroid == centres[r.cluster] for r in got)
    assert all(r.inertia == sum(d for _, d in want.values()) and r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) for r in got)


def test_clusters_of_few_or_equal_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<double>")
    got = centroids.cluster_vectors(few, dimensions=2).collect()
    # Equal centroids are equally near, so the second of them has no vectors.
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)] and len({r.cluster for r in got}) == 2
    assert centroids.cluster_vectors(few.where("vec_id > 5"), dimensions=2).count() == 0


def test_equal_distance_favours_the_smaller_number():
    planes = centroids.Bisectors(np.array([[0, 0], [4, 0], [0, 4], [4, 0]]))
    assert planes.nearest(np.array([[2, 0], [4, 0], [2, 2], [0, 3]])).tolist() == [0, 1, 0, 2]


def _plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: ordinary, null, empty, very long, repeated, and with licence lines."""
    rng = random.Random(3)
    found = {i: " ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for i in range(400)}
    found |= {i: "the warm cat sat" for i in range(400, 440)}
    found |= {440: None, 441: "", 442: " .\n\x00", 443: "the cat " * 30_000 + MIT, 444: "İ\x1cΣ MIT\x00LICENSE mit-license", 445: MIT * 3,
              446: GRANT, 447: GRANT.replace("associated", "other"), 448: GRANT.replace("free of charge", "for a small fee"),
              449: "Licensed under the Apache License, Version 2.0. " + GRANT, 450: GRANT[60:], 451: "license mit"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "s", "n", "r", "k", "w", 1) for i, t in texts.items()], DOCS).repartition(3)


def test_named_licences_equal_a_plain_count(docs, texts):
    got = {r.row.doc_id: r for r in licenses.find_licenses(docs, wordings=licenses.NAMES).collect()}
    for i, text in texts.items():
        words = _plain_words(text)
        want = [(at, n) for at in range(len(words)) for n, name in enumerate(licenses.NAMES)
                if words[at : at + len(name.text.split())] == name.text.split()]
        assert got[i].n_words == len(words) and [(p.start, p.wording) for p in got[i].places] == want
    assert licenses.find_licenses(docs.where("doc_id < 0")).count() == 0
    assert licenses.find_licenses(docs.union(docs).where("doc_id = 445")).select("places").distinct().count() == 1


def test_quoted_licences_need_their_key_phrases(docs):
    got = {r.row.doc_id: r.places for r in licenses.find_licenses(docs).collect()}
    labels = {i: [p.label for p in places] for i, places in got.items()}
    assert labels[446] == labels[447] == ["mit"] and labels[448] == [] and labels[451] == []
    assert labels[449] == ["apache", "apache-2.0", "mit"]
    assert got[446][0].share == 1 and got[447][0].share == 1 - 1 / len(_plain_words(GRANT))
    assert labels[450] == []  # the key phrase at the beginning is cut off


def test_rare_words_never_decide_what_is_found():
    wordings, words = licenses.NAMES + licenses.NOTICES, licenses.ascii_words((GRANT + " " + MIT + " Apache License, Version 2.0").encode())
    rng, found = random.Random(2), set()
    for _ in range(20):
        index = licenses.WordingIndex(wordings)
        found.add(tuple(index.arrange({w: rng.randint(0, 9) for w in index.key_words}).find(words)))
    assert len(found) == 1 and len(found.pop()) == 4


def _ranking(texts, query, top):
    """Scores of all documents for one query, worked out one by one."""
    counts = {i: Counter(_plain_words(t)) for i, t in texts.items()}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    scores = {}
    for i, held in counts.items():
        damper = 75 + 25 * lengths[i] * n // total
        scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for c in counts.values()) + 1)))
                        * (1_000_000_000 * held[w] // (1000 * held[w] + 12 * damper)) for w in _plain_words(query))
    best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_ranking_equals_scoring_all(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "_BLOCK", 64)
    rng = random.Random(9)
    asked = {i: " ".join(rng.choices(WORDS + ["unseen"], k=6)) for i in range(12)} | {20: None, 21: "", 22: "unseen", 23: "the warm cat sat", 24: "mit mit license"}
    queries = spark.createDataFrame([*asked.items(), (23, asked[23])], "item_id long, text string")
    got = {}
    for r in ranked_search.best_documents(docs, queries).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = {i: _ranking(texts, q, 20) for i, q in asked.items()}
    assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, rows in want.items() if rows}


def test_ranking_in_several_batches_and_of_nothing(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "item_id long, text string")
    once = sorted(ranked_search.best_documents(docs, queries).collect())
    monkeypatch.setattr(ranked_search, "_QUERY_CHARACTERS", 20)
    assert sorted(ranked_search.best_documents(docs, queries).collect()) == once
    assert ranked_search.best_documents(docs.where("doc_id < 0"), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.where("item_id < 0")).count() == 0
