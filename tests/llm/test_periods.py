"""Periodic runs against a plain search by definition."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.llm.periods import WaveletTree, find_runs, periodic_runs, strongest_run

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a smallest period and at least four times its length."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(q, len(words) + 1):
            if k == len(words) or words[k] != words[k - q]:
                if k - start >= max(6, 4 * q):
                    # Smaller periods come first, so this one is no multiple unless its stretch is new.
                    found.setdefault((start, k - start), q)
                start = k - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9), st.integers(0, 8)), max_size=6))
def test_runs_by_definition(parts):
    words = [w for base, times, more in parts for w in (base * (times + 1))[: len(base) * times + more % len(base)]]
    assert list(zip(*map(np.ndarray.tolist, find_runs(np.array(words, np.int64))))) == plain_runs(words)


def test_successor_in_a_range():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 100):
        values = rng.permutation(n)
        low = rng.integers(0, n, 200)
        high = rng.integers(low, n + 1)
        least = rng.integers(0, n + 1, 200)
        want = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(low, high, least)]
        assert WaveletTree(values).successor(low, high, least).tolist() == want


def test_texts(spark):
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "x y " * 6, "  " * 7, " ".join(prose(30_000)), "ab cd\n" * 20_000]
    for period in range(1, 40):
        texts.append("\n ".join(prose(rng.randrange(50)) + (prose(period) * 9)[: rng.randrange(3 * period, 9 * period + 1)] + prose(rng.randrange(50))))
    texts += texts[-3:]
    rows = [(None if k % 7 == 0 else k // 2, t, "a", 1, "b") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int, found string").repartition(3)
    found = periodic_runs(docs).withColumn("best", strongest_run("runs"))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"], r["best"] and tuple(r["best"])) for r in found.collect()]
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 20_000 else [(0, 40_000, 2)] if words[0] == "ab" else []
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        want.append((doc_id, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone), best))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs(docs.where("false")).count() == 0
