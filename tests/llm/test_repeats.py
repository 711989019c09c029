"""Runs of repeated words against a search over all periods."""

import hashlib
import random

import numpy as np
import pytest

from goldleaf.llm.repeats import add_runs, find_runs, run_digests


def brute_force(words):
    """(start, end, period) of every maximal stretch with at least four periods and six words."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            end = i + q
            smaller = any(words[start : end - r] == words[start + r : end] for r in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                out.append((start, end, q))
            i += 1
    return sorted(out)


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        period = [rng.choice("abc") for _ in range(rng.randint(1, rng.choice([2, 4, 13])))]
        words += (period * rng.randint(1, 9))[: rng.randint(1, 80)]
    return words


@pytest.mark.parametrize("seed", range(3))
def test_runs_are_those_of_all_periods(seed):
    rng = random.Random(seed)
    codes = {x: np.uint64(rng.getrandbits(64)) for x in "abc"}
    for _ in range(200):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0] + [len(x) for x in texts])
        found = find_runs(np.array([codes[x] for t in texts for x in t], np.uint64), bounds)
        assert sorted(found) == [(a + at, b + at, q) for at, t in zip(bounds.tolist(), texts) for a, b, q in brute_force(t)]


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(9)
    texts = ["".join(x + rng.choice([" ", "\n", " \t ", "\x0b"]) for x in repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \n", "Ab ab " * 9, "ö ö ö ö ö ö", "x " * 60_000, " ".join(f"w{i}" for i in range(70_000)), "a a a a a a", "a a a a a a"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, Runs int").repartition(3)
    found = {r.doc_id: r for r in add_runs(frame).collect()}
    digests = {r.doc_id: r for r in run_digests(frame).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_force(words) if len(words) < 1000 else [(0, 60_000, 1)] if words[0] == "x" else []
        dropped = {k for a, b, q in runs for k in range(a + q, b)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert ([(r.start, r.start + r.length, r.period) for r in found[i].runs], found[i].collapsed) == (runs, kept)
        longest = min(runs, key=lambda r: (r[0] - r[1], r[0], r[2]), default=None)
        lines = "".join(f"{a},{b - a},{q}\n" for a, b, q in runs)
        row = digests[i]
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        assert (row.start, row.period) == ((longest[0], longest[2]) if longest else (None, None))
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_no_documents(spark):
    assert add_runs(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()
