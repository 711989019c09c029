"""The corpus pipeline on a small corpus."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert all(a >= b for a, b in zip(sizes, sizes[1:])) and 0 < sizes[-1] < sizes[0]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "epoch", "position"]
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty() and mixed.agg(F.max("epoch")).first()[0] <= 4


def test_copies_share_four_fifths_of_their_five_word_runs(spark):
    words = [f"w{i}" for i in range(104)]
    edited = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    # One changed word inside the text changes five of its 100 runs; two leave 90 of 110, three 85 of 115.
    rows = [(1, edited()), (2, edited(20, 60)), (3, edited(10, 30, 50, 70, 90))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [1, 3]
