"""Word and shingle hashes against plain Python."""

import re

import numpy as np
import pyarrow as pa

from goldleaf.llm.words import ALPHANUMERIC, SPACED, sequences, words_of

TEXTS = ["", None, "One two\tTWO  two", "ñandú Ñ \x0b x", " lead and trail ", "a", "x" * 5000 + " y", "\x00 \x1f a-b"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_same_words_have_same_hashes():
    words = words_of(pa.array(TEXTS))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in TEXTS]
    assert words.counts.tolist() == [len(w) for w in plain]
    flat = [w for ws in plain for w in ws]
    hashes = words.hashes.tolist()
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


def test_word_rule_can_leave_out_punctuation():
    words = words_of(pa.array(["a-b_c 9é", "--", "é"]), ALPHANUMERIC)
    assert words.counts.tolist() == [4, 0, 1]


def test_hashes_do_not_depend_on_the_row_or_slice():
    column = pa.array(["skip", "one two three four five", None, "one two three four five"])
    words = words_of(column.slice(1), SPACED)
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()
    rows, shingles = sequences(words, 4)
    assert rows.tolist() == [0, 0, 2, 2] and len(np.unique(shingles)) == 2


def test_short_texts_are_one_sequence():
    rows, shingles = sequences(words_of(pa.array(["b a", "a b", "a b", "", "a"])), 4)
    assert sorted(rows.tolist()) == [0, 1, 2, 4]
    by_row = dict(zip(rows.tolist(), shingles.tolist()))
    assert by_row[1] == by_row[2] and len(set(by_row.values())) == 3
