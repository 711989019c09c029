"""Class-based bigram scores: exact counts, and better than word frequencies on unseen documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import perplexity
from goldleaf.llm.perplexity import exchange_classes, score_perplexity


def learned():
    return F.col("doc_id") % 3 != 0


@pytest.mark.parametrize("frequent", [400_000, 10])
def test_counts_and_base_score(spark, documents, odd, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    frame = documents.unionByName(odd.filter("doc_id IS NOT NULL"))
    texts = frame.select("doc_id", "text").collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for r in texts if r.doc_id % 3 for w in split(r.text))
    n, v = sum(counts.values()), len(counts)
    rows = score_perplexity(frame, learned()).collect()
    expected = Counter()
    for r in texts:
        own = split(r.text)
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)
        expected[r.doc_id, len(own), sum(counts[w] > 0 for w in own), n, round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == expected
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 9000]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_exchange_finds_classes_that_alternate():
    pairs = np.zeros((6, 6))
    pairs[np.ix_([0, 2, 4], [1, 3, 5])] = pairs[np.ix_([1, 3, 5], [0, 2, 4])] = 10
    start = np.random.default_rng(1).permutation(6)
    own = exchange_classes(pairs[np.ix_(start, start)], 2)
    assert len({(int(c), int(u) % 2) for c, u in zip(own, start)}) == 2


def test_no_documents(spark, odd):
    assert score_perplexity(odd.filter("false")).isEmpty()
    rows = score_perplexity(odd, F.lit(False)).collect()
    assert len(rows) == odd.count() and all(r.n_known == 0 and r.base_score == 0 for r in rows)


@pytest.mark.parametrize("frequent", [400_000, 60])
def test_words_outside_the_clustering_get_classes_from_their_neighbours(spark, monkeypatch, frequent):
    """Two kinds of made-up words alternate; their endings say nothing about the kind."""
    monkeypatch.setattr(perplexity, "WORDS", 40)
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    rng = np.random.default_rng(4)
    word = lambda kind: f"{kind}{min(int(rng.pareto(0.7) * 10), 400)}xx"
    rows = [(i, " ".join(word("ab"[j % 2]) for j in range(200))) for i in range(300)]
    found = score_perplexity(spark.createDataFrame(rows, "doc_id bigint, text string"), learned()).filter("doc_id % 3 = 0")
    gain = found.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    # Knowing the kind of the next word halves the choice: log10(2) = 0.30.
    assert gain > 0.25


@pytest.mark.parametrize("frequent", [400_000, 50])
def test_score_is_the_sum_over_all_bigrams(spark, documents, monkeypatch, frequent):
    """Every token's probability, computed one by one from the classes that the words were given."""
    kept, real, create = {}, perplexity.stored, perplexity.Lexicon.__init__
    endings = []
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    monkeypatch.setattr(perplexity, "stored", lambda frame, name: kept.setdefault((name, len(kept)), real(frame, name)))
    monkeypatch.setattr(perplexity.Lexicon, "__init__", lambda self, *args: create(self, *args) or endings.extend(args[3]))
    scores = {r.doc_id: r.score for r in score_perplexity(documents, learned()).collect()}
    (labelled,) = [frame for name, frame in kept.items() if name[0] == "classes"]
    classes = {r.doc_id: list(r.classes) for r in labelled.select("doc_id", "classes").collect()}
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", r.text.lower()), None] for r in documents.collect()}

    class_of, counts, pairs = {}, Counter(), Counter()
    for key, own in texts.items():
        assert len(own) == len(classes[key])
        assert all(class_of.setdefault(word, c) == c for word, c in zip(own, classes[key]))
        if key % 3:
            counts.update(own)
            pairs.update((class_of[a], class_of[b]) for a, b in zip([None, *own], own))
    # Words of a class share its probability; each kind of ending leaves room for one unseen word.
    size = Counter(int(c) for c in endings)
    for word, n in counts.items():
        size[class_of[word]] += n + 1
    total = sum(size.values())
    after = Counter()
    for (a, _), n in pairs.items():
        after[a] += n

    def probability(before, word):
        a, b = class_of[before], class_of[word]
        follows = (pairs[a, b] + perplexity.PRIOR * size[b] / total) / (after[a] + perplexity.PRIOR)
        return follows * (counts[word] + 1) / size[b]

    for key, own in texts.items():
        assert scores[key] == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip([None, *own], own)))
