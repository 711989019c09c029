"""Near-copy groups against all pairs."""

import random

import numpy as np
import pytest

from goldleaf.llm import near_copies
from goldleaf.llm.near_copies import group_near_copies, keep_one_copy


def brute_force(rows, shingle=4, percent=85):
    """(doc_id, set size, smallest linked doc_id) of every document."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {key: key for key in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(key, len(sets[key]), root(key)) for key in keys}


def copies(seed, n=40):
    """Texts of all lengths with chains of edited copies, shared passages, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage, rows = [word() for _ in range(40)], []
    for _ in range(n):
        words = [word() for _ in range(rng.choice([1, 2, 3, 4, 6, 8, 10, 12, 14, 15, 16, 17, 20, 25, 33, 60, 90, 200, 500]))]
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            rows.append(" ".join(words))
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                at = rng.randrange(len(words) + 1)
                words = words[:at] + [word()] + words[at + rng.choice([0, 1]) :]
            words = words or [word()]
    rows += [None, "", "  ", "A b", "a  B"]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


def result(spark, rows, **rule):
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, n_shingles int").repartition(3)
    return {tuple(r) for r in group_near_copies(frame, **rule).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    rows = copies(seed, 150)
    assert result(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("shingle, percent", [(5, 80), (1, 80), (2, 60)])
def test_other_lengths_and_percentages(spark, shingle, percent):
    rows = copies(3, 100)
    expected = brute_force(rows, shingle, percent)
    assert expected != brute_force(rows, shingle, 85)
    assert result(spark, rows, shingle=shingle, percent=percent) == expected


def test_large_regions_are_split_without_losing_links(spark, monkeypatch):
    rows = copies(5, 40)
    monkeypatch.setattr(near_copies, "REGION", 300)
    monkeypatch.setattr(near_copies, "PIVOTS", 2)
    monkeypatch.setattr(near_copies, "ROUNDS", 1)
    assert result(spark, rows) == brute_force(rows)


def test_no_documents(spark):
    assert result(spark, []) == set()
    assert result(spark, [(1, None), (2, None)]) == {(1, 0, 1), (2, 0, 2)}


def test_rows_that_share_an_id_are_grouped_by_their_own_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "something else entirely, with other words"), (1, text), (1, text), (2, text + " more"), (3, "unlike"), (None, text)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(tuple(r) for r in group_near_copies(frame).collect()) == [(1, 3, 1), (1, 57, 1), (1, 57, 1), (2, 58, 1), (3, 1, 3)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near, other = text + " more", " ".join(f"v{i}" for i in range(60))
    rows = [(3, text), (5, text), (5, other), (7, other + " end"), (9, "twice the same row"), (9, "twice the same row"), (None, near), (None, "no id"), (11, None), (12, " ")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, class int").repartition(3)
    kept = keep_one_copy(frame)
    assert kept.columns == frame.columns
    expected = [(3, text), (5, other), (9, "twice the same row"), (None, "no id"), (11, None), (12, " ")]
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_links_do_not_grow_with_the_number_of_tasks(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:at] + [f"x{i}"] + words[at:]) for i in range(300) for at in [rng.randrange(300)]]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(16)
    few, many = (near_copies._meetings(frame, 4, 85, tasks).count() for tasks in (4, 64))
    assert 299 <= few < 330 and 299 <= many < 330


def test_sketches_of_linked_sets_meet_in_a_region():
    rng = np.random.default_rng(3)
    for size in (12, 40, 200, 2000):
        base = np.unique(rng.integers(0, 2**52, size, dtype=np.uint64))
        edits = len(base) * 8 // 100
        other = np.unique(np.concatenate([base[edits:], rng.integers(0, 2**52, edits, dtype=np.uint64)]))
        values, bounds = np.concatenate([base, other]), np.array([0, len(base), len(base) + len(other)])
        rows, keys, sketches = near_copies.region_keys(values, bounds, 85)
        mine = {k: s for r, k, s in zip(rows, keys, sketches, strict=True) if r == 0}
        assert any(k in mine and near_copies.close(mine[k], s) for r, k, s in zip(rows, keys, sketches, strict=True) if r == 1)
