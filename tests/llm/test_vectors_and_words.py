"""Clustering, similar vectors and spelling variants against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm import clustering, similar, spelling

VECTORS = "vec_id bigint, embedding array<double>, label int"
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None, *[1.0] * 7], 1),
       (904, [float("inf")] * 8, 1), (905, [], 1), (None, [1.0] * 8, 1)]


def plain_clusters(points, k, rounds):
    """Lloyd's rounds in whole numbers of any size."""
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [x for _, x in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centroids))
                for _, x in points]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            if mine := [x for (_, x), (_, c) in zip(points, found, strict=True) if c == i]:
                centroids[i] = [sum(v) // len(mine) for v in zip(*mine, strict=True)]
    return sorted((p, c, d) for (p, _), (d, c) in zip(points, assign(), strict=True)), centroids


@pytest.mark.parametrize("n", [3, 400])
def test_clusters_equal_those_of_a_full_search(spark, n):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((n, 8)).round(1)
    x[n // 2:] = x[:n - n // 2]  # every vector twice, which gives ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, *ODD, (950, [1.0] * 7, 1)], VECTORS).withColumn("cluster", F.lit("clash"))
    points = clustering.whole_vectors(df, dims=8, scale=64)
    got, centroids = clustering.cluster(points, 5, 3, "1")
    plain = [(i, [math.floor(64 * v) for v in e]) for i, e, _ in [*rows, (901, [0.0] * 8, 1)]]
    assert (sorted(tuple(r) for r in got.collect()), centroids) == plain_clusters(plain, 5, 3)


def test_no_points_and_too_long_points(spark):
    df = spark.createDataFrame(ODD[:1], VECTORS)
    assert clustering.cluster(clustering.whole_vectors(df, 8, 64), 5, 3, "1")[0].count() == 0
    long = spark.createDataFrame([(1, [1e12] * 8, 0)], VECTORS)
    with pytest.raises(Exception, match="too long"):
        clustering.cluster(clustering.whole_vectors(long, 8, 64), 5, 3, "1")


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(8)
    x = rng.integers(-90, 90, (500, 6))
    pivots, centroids = x[:9].copy(), x[20:40]
    pivots[3] = pivots[2]
    far = np.sqrt(clustering.squared(x[:, None], pivots[None]).astype(float))
    low = clustering.Bounds(pivots, centroids).lower(far)
    true = np.sqrt(clustering.squared(x[:, None], centroids[None]).astype(float))
    assert (low <= true).all() and (low > 0.9 * true).any()


def plain_links(rows, least):
    """``n_links, component`` of each row, from all pairs."""
    fit = [i for i, (_, e, label) in enumerate(rows) if label is not None and e and None not in e
           and np.isfinite(e).all() and any(e)]
    group, links = list(range(len(rows))), Counter()
    for a, b in itertools.combinations(fit, 2):
        x, y = np.array(rows[a][1]), np.array(rows[b][1])
        if rows[a][2] == rows[b][2] and len(x) == len(y) and x @ y >= least * np.linalg.norm(x) * np.linalg.norm(y):
            links.update((a, b))
            group = [group[a] if g == group[b] else g for g in group]
    return sorted((r[0], links[i], min(o[0] for o, g in zip(rows, group, strict=True) if g == group[i]))
                  for i, r in enumerate(rows))


def test_similar_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "ROWS_PER_BLOCK", 40)  # cuts the large groups into blocks
    monkeypatch.setattr(similar, "ROWS_AT_ONCE", 16)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 24))
    x[100:220] = x[0] + 0.14 * rng.standard_normal((120, 24))  # near copies, about half of them linked directly
    x[220:260] = x[1]  # exact copies
    x[260:280] = 3 * x[2]
    rows = [(int(i), v.tolist(), [0, 1, None][i % 3] if i >= 300 else 0) for i, v in enumerate(x)]
    rows += [*ODD[:-1], (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), rows[1]]
    df = spark.createDataFrame([*rows, ODD[-1]], VECTORS).withColumn("n_links", F.lit("clash"))
    got = similar.near_vectors(df, 0.98)
    assert sorted(tuple(r) for r in got.collect()) == plain_links(rows, 0.98)
    assert similar.near_vectors(df.limit(0), 0.98).count() == 0
    assert similar.near_vectors(df.where("vec_id = 900"), 0.98).first()[1:] == (0, 900)


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("parts", [(1, 4), (2, 3), (3, 1)])
def test_near_words_share_a_signature(parts):
    rnd = random.Random(5)
    for _ in range(500):
        word = "".join(rnd.choice("aabcdeé") for _ in range(rnd.randrange(6, 12)))
        i, letter = rnd.randrange(len(word)), rnd.choice("abcß")
        for near in (word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:], word[:i] + letter + word[i:]):
            (a, x), (b, y) = (spelling.signatures(w, *parts) for w in (word, near))
            assert any(p == q for p, q in zip(a, b, strict=True)) and (x ^ y).bit_count() <= 2


def test_spelling_variants_against_all_pairs(spark):
    rnd = random.Random(6)
    counts = Counter({"letter": 700, "lettér": 100, "lettre": 90, "lettérs": 9, "abcdefg": 5, "abcdef": 25,
                      "abcdeg": 25, "short": 50, "rarely": 4})
    for _ in range(150):
        counts["".join(rnd.choice("abc") for _ in range(rnd.randrange(6, 9)))] += rnd.choice([5, 6, 30, 200])
    words = [(w,) for w, n in counts.items() for _ in range(n)]
    got = spelling.spelling_variants(spark.createDataFrame([*words, (None,), ("",)], "word string"))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if v != w and one_apart(v, w)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 5 * kept[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()), key=str)
    assert root("lettérs") == "letter" and form["abcdefg"] == "abcdef"
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "The CAFÉ's naïve x9Y"), (1, "ß"), (2, None), (3, ""), (4, "9")],
                                 "doc_id bigint, text string").withColumn("word", F.lit("clash"))
    assert sorted(map(tuple, spelling.text_words(docs).collect())) == [
        (1, "cafÉ"), (1, "naïve"), (1, "s"), (1, "the"), (1, "x"), (1, "y"), (1, "ß")]
