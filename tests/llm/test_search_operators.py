"""Hard negatives, collocations and the parity-sketch join against brute force, on rows built here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from activity_analytics.llm import hard_negatives
from activity_analytics.llm.collocations import _scored, collocations
from activity_analytics.llm.hard_negatives import mine_hard_negatives
from activity_analytics.llm.parity_join import SizeBands, parity_sketch


def negatives_by_hand(rows: list[tuple]) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in usable if i != anchor)
        for s, positive, _ in [r for r in scored if r[2] == own][:5]:
            fits = [r for r in scored if r[2] != own and -50 * s <= -100 * r[0] <= -95 * s][:3]
            found += [(anchor, positive, k + 1, r[1], -s, -r[0]) for k, r in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 0.5])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 128)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = [(k, [c + rng.gauss(0, spread) for c in centres[k % 9]], rng.randrange(3)) for k in range(400)]
    rows += [(k, [1.0] * 6, k % 2) for k in range(400, 600)]  # one vector that a third of the rows share
    rows += [(600, None, 1), (605, [1.0, None], 1), (610, [math.nan] * 6, 1), (615, [math.inf] * 6, 1), (620, [1.0] * 6, None),
             (625, [], 1), (630, [2.0, 1.0], 1), (635, [0.0] * 6, 2), (None, [1.0] * 6, 1), (640, [3e5] * 6, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == negatives_by_hand(rows)


def test_hard_negatives_of_odd_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)],
                                    "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_tree_leaves_out_branches(spark):
    rng = np.random.Generator(np.random.PCG64(1))
    centres = rng.integers(-20_000, 20_000, (16, 8))
    vectors = (centres[np.arange(4000) % 16] + rng.integers(-50, 50, (4000, 8))).astype(np.int32)
    nodes = hard_negatives.fit_tree(vectors[:1000], 400_000)
    rows = spark.createDataFrame([(k, 0, v.tobytes()) for k, v in enumerate(vectors)], "id long, label long, vector binary")
    leaves = hard_negatives._measure(rows, nodes)
    query = vectors[:1]
    best = np.sort(vectors.astype(int) @ query[0].astype(int))[-5:]
    reached = list(nodes[0].reached(query, best[:1, None].astype(float), np.full((1, 1), 1e18), np.arange(1)))
    assert sum(leaves.values()) == 4000 and 0 < len(reached) <= len(leaves) / 4


def phrases_by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if a >= least and " " in p}
        inside = {q for p, a in frequent.items() for w in [p.split()] for i, j in combinations(range(len(w) + 1), 2)
                  if 2 <= j - i < len(w) for q in [" ".join(w[i:j])] if a >= f[q]}
        scored = []
        for p in frequent.keys() - inside:
            w = p.split()
            parts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((1000 * f[p] * total[lang] // (a * b), k) for k, (a, b) in enumerate(parts))
            scored.append((-score, -f[p], p.encode(), *parts[k]))
        found += [(lang, r + 1, p.decode(), -a, left, right, total[lang], -s)
                  for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_collocation_score_is_exact_beyond_64_bits(spark):
    a, n = 3_000_000_019, 7_000_000_000_001
    phrases = spark.createDataFrame([("en", "x y", a), ("en", "x", a + 2), ("en", "y", a + 5)], "lang string, phrase string, n long")
    (row,) = _scored(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).collect()
    assert row["score"] == 1000 * a * n // ((a + 2) * (a + 5))


@pytest.mark.parametrize("percent", [60, 90, 99])
def test_linked_sets_share_a_sketch_word(percent):
    bands = SizeBands(percent)
    rng = np.random.Generator(np.random.PCG64(2))
    for size in (1, 8, 9, 10, 57, 300, 2000):
        other = size * 100 // percent
        assert 0 <= bands.band(other) - bands.band(size) <= 1
        elements = rng.integers(0, 1 << 64, other, np.uint64)
        words = bands.words(bands.band(other))
        a, b = parity_sketch(elements, words), parity_sketch(elements[:size], words)
        assert (a == b).any() and np.bitwise_count(a ^ b).sum() <= other - size <= bands.most_apart(size, other)
