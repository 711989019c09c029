"""Benchmark overlap against a search for every window."""

import random
import re

import pytest

from goldleaf.llm import decontamination
from goldleaf.llm.decontamination import mark_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    out = {}
    for key, text in documents:
        own, hits, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if (at := tuple(own[i : i + n])) in windows:
                    hits.update(range(i, i + n))
                    found |= windows[at]
        out[key] = len(own), sorted(hits), sorted(found)
    return out


def tables():
    rng = random.Random(4)
    text = lambda n: rng.choice(["", "¡"]).join(rng.choice(["a", "of", "The", "é9", "word", "longer"]) + rng.choice([" ", ", ", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 30]) + 2)) for i in range(30)] + [(77, None), (78, ""), (79, "Word"), (79, "é9 é9"), (5, "x y z")]
    documents = [(i, text(rng.randint(0, 80)) + (rng.choice(items)[1] or "") + text(rng.randint(0, 9))) for i in range(150)]
    return documents + [(900, None), (901, ""), (902, "word"), (903, "sword words")], items


@pytest.mark.parametrize("block", [2 << 20, 700])
def test_hits_are_those_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    documents, items = tables()
    frame = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id bigint, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    marked = mark_benchmark(frame, benchmark).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hit_words), sorted(r.items)) for r in marked} == brute_force(documents, items)
    clean = {r.doc_id for r in mark_benchmark(frame, benchmark, drop=True).collect()}
    assert clean == {key for key, (_, hits, _) in brute_force(documents, items).items() if not hits}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.hit_words, r["items"]) for r in mark_benchmark(documents, benchmark).collect()] == [(2, [], [])]
    assert mark_benchmark(documents.filter("false"), benchmark).isEmpty()
