"""From raw documents to a training mix, in five stages.

Every stage works on all that the one before it kept, and its result is written
to the cluster's shared folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.llm.decontamination import mark_benchmark
from goldleaf.llm.mixing import corpus_mix
from goldleaf.llm.near_copies import keep_one_copy
from goldleaf.llm.quality import fit_quality, score_quality
from goldleaf.llm.tables import read, stored
from goldleaf.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, below=0.5).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are at least as likely good as poor."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return score_quality(docs, model, least=0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80% of their five-word shingles; documents without words stay."""
    return keep_one_copy(docs, shingle=5, percent=80).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return mark_benchmark(docs, read(spark, sf_dir, "benchmark"), drop=True).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The configured mix, with the epoch and position of each document."""
    return corpus_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_copies),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
