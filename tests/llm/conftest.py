"""Made-up documents in two invented languages, some of them with odd rows."""

import random

import pytest

EN = "the of and to in is that for it with as was on be at by this from or an".split()
XX = "dö ka mü ta rö fen lis sor bel naf düt gor hin jup kel lom nim pur qua ros".split()
BAD = ["grobian", "schuft"]


def sentence(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "", "ing", "ed", "ly"]) for _ in range(n)) + "."


def corpus(n=600, seed=3):
    """(doc_id, text, lang, quality, toxic): poor texts shout, toxic texts hold a word of ``BAD``."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang, poor, toxic = rng.choice(["aa", "bb"]), rng.random() < 0.3, rng.random() < 0.2
        text = sentence(rng, EN if lang == "aa" else XX, rng.randint(20, 120))
        if toxic:
            parts = text.split()
            parts.insert(rng.randrange(len(parts)), rng.choice(BAD))
            parts.insert(rng.randrange(len(parts)), rng.choice(BAD))
            text = " ".join(parts)
        if poor:
            text = " ".join(w.upper() + "!!" for w in text.split())
        rows.append((i, text, lang, int(not poor), int(toxic)))
    return rows


ODD = [(9001, None), (9002, ""), (9003, "  \n "), (9004, "!!! 123"), (9005, "word " * 60_000), (9006, "same same"), (9006, "same same"), (None, "no id")]


@pytest.fixture(scope="session")
def documents(spark):
    """The corpus, with a column named like a result."""
    rows = [(i, t, lang, "kept") for i, t, lang, _, _ in corpus()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, Score string").repartition(4)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, q, t) for i, _, _, q, t in corpus()], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame([(i, t, None, "x") for i, t in ODD], "doc_id bigint, text string, lang string, Score string")
