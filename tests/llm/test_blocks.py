"""Repeated passages, collocations and clusters against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ledgerlake.llm import blocks, centroids, collocations, repeats


@pytest.fixture(scope="module")
def small_blocks():
    """Blocks so small that every test table has several."""
    bytes_before = blocks.in_key_order.__defaults__, blocks.spread.__defaults__
    blocks.in_key_order.__defaults__ = blocks.spread.__defaults__ = (2000,)
    yield
    blocks.in_key_order.__defaults__, blocks.spread.__defaults__ = bytes_before


def invented_texts(n: int) -> list[str]:
    """Texts of few different words with shared passages, made up for the test."""
    rng = random.Random(11)
    some = lambda k: [rng.choice("ab cd Ef g, h. i\nj k l".split(" ")) for _ in range(k)]
    shared = [some(k) for k in (5, 9, 12, 40)]
    return [" ".join(w for _ in range(rng.randrange(6)) for w in rng.choice([*shared, some(rng.randrange(9)), ["x"] * 11]))
            for _ in range(n)]


def _without_repeats(texts: dict, size: int) -> dict:
    seen, result = set(), {}
    for key in sorted(texts):
        ws = re.findall(r"[^\x20\x09-\x0D]+", texts[key])
        gone = set()
        for i in range(len(ws) - size + 1):
            window = tuple(ws[i:i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        result[key] = (len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone))
    return result


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_only_the_first_copy_of_a_passage_stays(spark, small_blocks, size):
    texts = dict(enumerate(invented_texts(150), 5))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = repeats.remove_repeats(table, size=size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == _without_repeats(texts, size)


def test_repeats_in_odd_texts(spark, docs, texts, no_docs):
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == _without_repeats(texts, 20)
    assert {r.row for r in rows} == {"extra"}
    assert repeats.remove_repeats(no_docs).count() == 0
    passage = " ".join(map(str, range(25)))
    odd = [(None, passage, 1), (None, None, 2), (3, passage, 3), (3, passage, 4)]
    rows = repeats.remove_repeats(spark.createDataFrame(odd, "doc_id long, text string, block int")).collect()
    assert Counter((r.doc_id, r.n_removed) for r in rows) == {(None, 0): 2, (3, 25): 2}


def _phrases(rows, min_count: int, top: int) -> list[tuple]:
    found, total = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(ws)
            found.update((lang or "und", tuple(ws[i:i + k])) for k in range(1, 5) for i in range(len(ws) - k + 1))
    often = {p: a for p, a in found.items() if a >= min_count and len(p[1]) > 1}
    absorbed = {(lang, ws[i:j]) for (lang, ws), a in often.items() for i in range(len(ws)) for j in range(i + 2, len(ws) + 1)
                if j - i < len(ws) and 100 * a >= 80 * often[lang, ws[i:j]]}
    ranked = []
    for (lang, ws), a in often.items():
        if (lang, ws) not in absorbed:
            cuts = [(found[lang, ws[:k]], found[lang, ws[k:]]) for k in range(1, len(ws))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            ranked.append((lang, -(2_000_000 * a // (left + right)), -a, " ".join(ws).encode(), left, right))
    place, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(ranked):
        place[lang] += 1
        if place[lang] <= top:
            result.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return result


def test_collocations(spark, small_blocks, docs, no_docs):
    rows = [(t, [None, "en", "und"][i % 3]) for i, t in enumerate([*invented_texts(300), None, "", "É é.É é", "a\x1cb a\x1cb"])]
    table = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)], "doc_id long, text string, lang string, words string")
    for min_count, top in ((30, 2000), (3, 40)):
        ours = collocations.collocations(table, min_count=min_count, top=top).collect()
        assert sorted(map(tuple, ours)) == _phrases(rows, min_count, top)
    odd = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations.collocations(docs, min_count=2).collect())) == _phrases(odd, 2, 2000)
    assert collocations.collocations(no_docs).count() == 0


def _clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    order = sorted(rows, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())
    points = np.array([[int(np.floor(256 * x)) for x in v] for _, v in rows])
    middles = [[int(np.floor(256 * x)) for x in v] for _, v in order[:k]]
    for last in [False] * rounds + [True]:
        squares = np.array([((points - m) ** 2).sum(1) for m in middles])
        nearest, distance = squares.argmin(0), squares.min(0)
        if not last:
            middles = [(points[nearest == c].sum(0) // n).tolist() if (n := (nearest == c).sum()) else m
                       for c, m in enumerate(middles)]
    digest = [sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    return sorted((i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest[c])
                  for (i, _), c, d in zip(rows, nearest, distance))


@pytest.mark.parametrize("apart", [0.0, 8.0])
def test_clusters(spark, apart):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=4) + apart * (i % 5)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    ours = centroids.cluster_vectors(table, dimensions=4, clusters=7, rounds=3).collect()
    assert sorted(map(tuple, ours)) == _clusters(rows, 7, 3)


def test_clusters_of_few_or_huge_vectors(spark):
    kind = "vec_id long, embedding array<float>, cluster string"
    assert centroids.cluster_vectors(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, [1e30] * 64, "x"), (1, [-1e30] * 64, "x"), (1, [-1e30] * 64, "x"), (2, [0.5] * 64, "x")]
    ours = centroids.cluster_vectors(spark.createDataFrame(rows, kind)).collect()
    assert len(ours) == 4 and all(r.distance == 0 for r in ours)


def test_bounds_rule_out_far_centroids_and_never_the_nearest():
    rng = np.random.default_rng(9)
    points = rng.integers(-500, 500, (400, 8)) + 20_000 * rng.integers(0, 9, (400, 1))
    now = centroids.Centroids(points[:9], points[:6])
    lengths, bounds = centroids._lengths(points, points[:9]), now.bounds(centroids._lengths(points, points[:6]))
    assert (bounds <= lengths).all()
    assert (bounds > lengths.min(1)[:, None]).mean() > 0.3
