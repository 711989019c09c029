"""Source mixing against a budget worked out by hand, and token totals of what is drawn."""

import random

from pyspark.sql import functions as F

from goldleaf.llm.mixing import budgets, mix


def levels():
    return {"domain": F.col("domain"), "source": F.col("source")}


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "z", 30.0), ("c", "w", 900.0), (None, None, 0.0)], "domain string, source string, most double")
    plan = budgets(leaves, ["domain", "source"], {("a",): 2.0, ("a", "x"): 3.0}, 400)
    # Shares 160, 80, 80 (and 80 of an empty branch): b holds 30, so a and c fill up 2 to 1; x holds 10, and y takes the rest of a.
    got = {r.source: round(r.budget, 6) for r in plan.collect()}
    assert got == {"x": 10, "y": round(370 * 2 / 3 - 10, 6), "z": 30, "w": round(370 / 3, 6), None: 0}


def corpus(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), *rng.choice([("a", "big"), ("a", "big"), ("a", "big"), ("a", "small"), ("b", None)]), "e") for i in range(3000)]
    rows += [(9001, None, "a", "big", "e"), (9002, "", "b", None, "e"), (9003, "w w", "a", "small", "e"), (9003, "w w", "a", "small", "e")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, domain string, source string, Epoch string").repartition(5)


def test_drawn_tokens_meet_the_budget(spark):
    documents = corpus(spark)
    drawn = mix(documents, levels(), {("b",): 3.0}, share=0.9, epochs=3).withColumn("n", F.regexp_count("text", F.lit("w")))
    assert drawn.columns == ["doc_id", "text", "domain", "source", "epoch", "position", "n"]
    total = documents.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    got = {r.domain: r.n for r in drawn.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    assert abs(got["b"] - min(0.9 * total * 0.75, 3 * documents.filter("domain = 'b'").agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0])) <= 30
    assert abs(sum(got.values()) - 0.9 * total) <= 90
    # Epochs are whole but for the last, which is a prefix of its order.
    for leaf in ({"domain": "a", "source": "big"}, {"domain": "b", "source": None}):
        own = drawn.filter(F.col("domain").eqNullSafe(leaf["domain"]) & F.col("source").eqNullSafe(leaf["source"]))
        last = own.agg(F.max("epoch")).first()[0]
        everything = documents.filter(F.col("domain").eqNullSafe(leaf["domain"]) & F.col("source").eqNullSafe(leaf["source"]))
        assert all(own.filter(F.col("epoch") == e).count() == everything.count() for e in range(1, last))
        order = sorted((r[0], r.doc_id) for r in everything.select(F.xxhash64(F.lit(1), F.lit(last), "doc_id"), "doc_id").collect())
        taken = sorted((r.position, r.doc_id) for r in own.filter(F.col("epoch") == last).collect())
        assert taken == order[: len(taken)]


def test_everything_and_nothing(spark):
    documents = corpus(spark)
    assert mix(documents, levels(), {}, share=5.0, epochs=2).count() == 2 * documents.count()
    assert mix(documents.filter("false"), levels(), {}).isEmpty()
    assert mix(documents, levels(), {}, share=0.0).isEmpty()
