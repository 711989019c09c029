"""Toxicity, quality and language: held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest
from conftest import EN, XX
from pyspark.sql import functions as F

from goldleaf.llm.languages import document_languages, fit_languages, label_languages
from goldleaf.llm.perplexity import document_perplexity
from goldleaf.llm.quality import fit_quality, isotonic, quality_scores, score_quality
from goldleaf.llm.tables import remainder
from goldleaf.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores


def learned():
    return F.col("doc_id") % 3 != 0


def held_out_accuracy(scored, labels, label):
    joined = scored.select("doc_id", "predicted").join(labels, "doc_id").filter(~learned())
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def check_rows(scored, n, columns):
    rows = scored.collect()
    assert scored.columns == columns and len(rows) == n
    assert all(0 <= row.score <= 1 for row in rows)
    return rows


def test_toxicity(documents, labels, odd):
    model = fit_toxicity(documents, labels, usable=learned())
    assert 0 < np.count_nonzero(model.weights) < 5_000
    assert held_out_accuracy(score_toxicity(documents, model), labels, "toxic") > 0.97
    check_rows(score_toxicity(odd, model), odd.count(), ["doc_id", "text", "lang", "score", "predicted"])
    clean = score_toxicity(documents, model, below=0.5)
    assert clean.filter(F.col("text").rlike("(?i)grobian|schuft")).count() < 0.1 * documents.filter(F.col("text").rlike("(?i)grobian|schuft")).count()


def test_quality(documents, labels, odd):
    model = fit_quality(documents, labels, usable=learned())
    assert held_out_accuracy(score_quality(documents, model), labels, "quality") > 0.97
    check_rows(score_quality(odd, model), odd.count(), ["doc_id", "text", "lang", "score", "predicted"])


def test_isotonic_pools_what_is_out_of_order():
    counts, good = np.array([2.0, 0, 2, 2, 4]), np.array([0.0, 0, 2, 0, 4])
    assert isotonic(counts, good).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_languages(documents, odd):
    model = fit_languages(documents, learned())
    right = label_languages(documents, model).filter(~learned()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    rows = check_rows(label_languages(odd, model), odd.count(), ["doc_id", "text", "lang", "lang_pred", "score"])
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {9001, 9002, 9003, 9004}


def test_languages_of_signs_and_of_long_varied_texts(spark, documents):
    model = fit_languages(documents)
    rng = random.Random(8)
    ends = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3)) for _ in range(4_000)]
    long = [" ".join(rng.choice(words) + " " + rng.choice(words) + rng.choice(ends) for _ in range(60_000)) for words in (EN, XX)]
    rows = [(1, "² ½ ①", "und"), (2, "ª", None), (3, long[0], "aa"), (4, long[1], "bb")]
    found = label_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), model).collect()
    assert [r.lang_pred for r in found if r.lang] == [r.lang for r in found if r.lang]
    assert found[1].lang_pred != "und"


@pytest.mark.parametrize("query, divisor, held", [(quality_scores, 3, 1), (document_languages, 4, 2), (document_perplexity, 7, 2), (toxicity_scores, 5, 0)])
def test_held_out_rows_teach_nothing(spark, documents, labels, scratch, query, divisor, held):
    """Labels, languages and texts of held-out rows change; what is said about all other rows does not."""
    out = []
    for name in ("before", "after"):
        kept = remainder("doc_id", divisor) != held if name == "after" else F.lit(True)
        docs = documents.select("doc_id", F.when(kept, F.col("text")).otherwise("completely other words").alias("text"), F.when(kept, F.col("lang")).otherwise("aa").alias("lang"))
        other = labels.select("doc_id", *(F.when(kept, F.col(c)).otherwise(1 - F.col(c)).alias(c) for c in ("quality", "toxic")))
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        other.write.parquet(f"{scratch}/{name}/labels.parquet")
        out.append({tuple(r) for r in query(spark, f"{scratch}/{name}").filter("NOT held_out").select("doc_id", F.round("score", 9)).collect()})
    assert out[0] == out[1] and len(out[0]) > 300


def test_nothing_to_learn_from(documents, labels, odd):
    none = labels.filter("false")
    assert score_toxicity(documents, fit_toxicity(documents, none)).filter("score > 0.01").isEmpty()
    assert score_quality(odd, fit_quality(documents, none)).filter("score != 0.5").isEmpty()
    assert label_languages(documents, fit_languages(odd)).filter("lang_pred != 'und'").isEmpty()
    empty = documents.filter("false")
    assert score_quality(empty, fit_quality(empty, labels)).isEmpty()
    assert score_toxicity(empty, fit_toxicity(empty, labels)).isEmpty()
