"""Ranking without a single-partition sort.

A global ``rank()`` window sorts every row in one task. These operators get
the same numbers from distributed steps:

* :func:`top_k_with_ties` takes the k-th largest value from Spark's
  distributed top-k (each task keeps k rows), keeps every row at or above it
  and ranks only those rows;
* :func:`count_below` gives each row the number of rows with a strictly
  smaller value: distinct values are counted (map-side combined), prefix
  sums run per ordered bucket of values, and bucket offsets are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.joins import lookup
from goldleaf.operators.keys import SINGLE_TASK_ROWS, ROWS_PER_BUCKET, _bucket_expr, _sample_boundaries


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` (descending), ties at the cut kept.

    ``rank`` = 1 + number of rows with a strictly greater value. NULL values
    are never ranked.
    """
    ranked = df.filter(F.col(value).isNotNull())
    cut = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("t")).first()
    threshold = cut["t"] if cut else None
    if threshold is None:
        return ranked.filter(F.lit(False)).withColumn(rank_name, F.lit(None).cast("int"))
    kept = ranked.filter(F.col(value) >= F.lit(threshold))
    w = Window.orderBy(F.col(value).desc())
    return kept.withColumn(rank_name, F.rank().over(w).cast("int"))


def count_below(df: DataFrame, value: str, name: str, source: DataFrame | None = None) -> DataFrame:
    """Append ``name`` = number of rows whose ``value`` is strictly smaller (NULLs excluded).

    ``source`` holds the rows to count, by default ``df``. Where ``df`` is the result of such steps itself, give
    the stored rows that it came from.
    """
    counts = (df if source is None else source).filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    distinct = counts.count()
    if distinct <= SINGLE_TASK_ROWS:
        w = Window.orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, -1)
        below = counts.withColumn(name, F.coalesce(F.sum("__n").over(w), F.lit(0)).cast("long"))
    else:
        buckets = max(2, -(-distinct // ROWS_PER_BUCKET))
        boundaries = _sample_boundaries(counts, [value], buckets, distinct)
        bucketed = counts.withColumn("__b", _bucket_expr(counts, [value], boundaries))
        totals = dict(bucketed.groupBy("__b").agg(F.sum("__n")).collect())
        offsets, running = [], 0
        for b in range(len(boundaries) + 1):
            offsets.append(running)
            running += totals.get(b, 0) or 0
        offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__b") + 1)
        w = Window.partitionBy("__b").orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, -1)
        below = bucketed.withColumn(
            name, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + offset_of).cast("long")
        ).drop("__b")
    below = below.select(F.col(value).alias("__v"), name)
    return lookup(df, below, F.col(value), F.col("__v")).drop("__v")
