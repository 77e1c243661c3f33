"""Resampling, source mixing and whitening against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import mixing, resampling, whitening

WORDS = ["Alpha", "beta", "GAMMA", "délta", "e2e", "zeta", "éta", "theta"]
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "?!"), (904, "tie " * 25), (904, "tie " * 25), (905, "long, " * 30000), (None, "no id " * 20)]


def texts(rng: random.Random, n: int) -> list[tuple[int, str]]:
    return [(k, "".join(rng.choice(WORDS[k % 3:]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.randrange(60)))) for k in range(n)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks_match_brute_force(spark, longest):
    docs = texts(random.Random(1), 400) + ODD
    target = [(k, "beta theta Beta zeta e2e " * 3) for k in range(5)] + [(9, None)]
    size = 500

    def features(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [crc32(" ".join(words[i:i + k]).encode()) % size for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    s, t = (Counter(b for _, x in rows for b in features(x)[1]) for rows in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)]
    want, able = {}, []
    for i, x in docs:
        words, found = features(x)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [len(found), weight, score]
        if words >= 20 and i is not None:
            able.append((-score, i))
    drawn = sorted(able)[:len(able) * 30 // 100]
    frame = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, rank int, part int").repartition(7)
    goal = spark.createDataFrame(target, "item_id long, text string")
    options = {"percent": 30, "longest": longest, "buckets": size}
    out = resampling.importance_ranks(frame, goal, **options).collect()
    assert len(out) == len(docs)
    assert all([r["n_features"], r["weight"], r["score"]] == want[r["doc_id"]] for r in out)
    assert sorted((r["rank"], -r["score"], r["doc_id"]) for r in out if r["rank"]) == [(k + 1, *x) for k, x in enumerate(drawn)]
    kept = resampling.resample(frame, goal, **options)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {i for _, i in drawn}
    assert resampling.importance_ranks(frame.limit(0), goal).count() == 0
    assert resampling.importance_ranks(frame, goal.limit(0)).count() == len(docs)


def fill(sizes: dict, weights: dict, words: float, most: float) -> dict:
    """Water-filling one source at a time."""
    done: dict = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in done}
        level = (words - sum(done.values())) / (sum(free.values()) or 1)
        over = [s for s, w in free.items() if w * level > most * sizes[s]]
        if not over:
            return done | {s: w * level for s, w in free.items()}
        done |= {s: most * sizes[s] for s in over}


def test_mix_meets_each_target(spark):
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["b", "b", "b", "b", "a", "é", None]), 1, "x", 2) for i, t in texts(rng, 600) + ODD]
    rows += [(5000, "one two", "tiny", 1, "x", 2), (5001, None, "void", 1, "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, own string, part int").repartition(5)
    out = mixing.mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)), rows_per_part=50)
    found = out.collect()
    assert len(found) == len(rows) and {"doc_id", "text", "source", "own", "part"} <= set(out.columns)
    sizes = Counter()
    for _, t, s, *_ in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, sum(sizes.values()), 3)
    taken = Counter()
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] + r["rest"] and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert taken["tiny"] == 6
    again = mixing.mix(docs.repartition(3), mixing.cyclic_weights(docs, (5, 2, 1)), rows_per_part=50)
    key = lambda r: (str(r["doc_id"]), r["taken"])
    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    words = mixing.repeated_texts(out).select("source", mixing.word_count(F.col("text")).alias("n")).groupBy("source").sum("n").collect()
    assert {s: n for s, n in words if n} == {s: n for s, n in taken.items() if n}
    assert mixing.mix(docs.limit(0), mixing.cyclic_weights(docs, (1,))).count() == 0


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_matches_numpy(spark, by_count):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).round(2)
    data[:200] = data[0]  # one vector holds much of the table
    odd = [(600, None), (601, [float("nan")] * 6), (602, [None] + [1.0] * 5), (603, [1.0]), (604, []), (605, [float("inf")] * 6), (606, [1e300] * 6)]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(data)] + [(None, [0.0] * 6, 1), (5, [-0.0] * 6, 1)] + [(*r, 1) for r in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(4)
    used = np.floor(256 * np.array([v for _, v, _ in rows[:502]])).astype(int)
    x = used if by_count else np.unique(used, axis=0)
    spread, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    out = whitening.whiten(vectors, components=4, by_count=by_count).collect()
    assert len(out) == 502
    signs = None
    for r in (r for r in out if r["vec_id"] not in (None, 5)):
        own = used[r["vec_id"]]
        assert r["n"] == len(x) and r["deviation"] == ((len(x) * own - x.sum(axis=0)) ** 2).sum()
        want = ((own - x.mean(axis=0)) @ axes / np.sqrt(spread))[::-1][:4]
        signs = np.sign(want * r["whitened"]) if signs is None else signs
        assert np.allclose(signs * r["whitened"], want, atol=1e-9) and r["identity_error"] < 1e-9
        assert np.allclose(r["explained"], (spread / spread.sum())[::-1][:4])


def test_whitening_of_degenerate_tables(spark):
    vectors = spark.createDataFrame([(k, [float(k % 3), 1.0, 2.0]) for k in range(9)], "vec_id long, embedding array<double>")
    out = whitening.whiten(vectors).collect()
    assert len(out) == 9 and all(len(r["whitened"]) == 1 and r["explained"] == [1.0] for r in out)
    same = whitening.whiten(vectors.where("vec_id % 3 = 1")).collect()
    assert [(r["whitened"], r["deviation"], r["n"]) for r in same] == [([], 0, 1)] * 3
    assert whitening.whiten(vectors.limit(0)).count() == 0
    far = spark.createDataFrame([(k, [float(k * 8_000_000)] * 3) for k in (-1, 0, 1)] * 2, "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["deviation"] for r in whitening.whiten(far).collect()} == {-1: None, 0: 0, 1: None}
