"""Gap-free surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`surrogate_key` instead cuts the key space into ordered buckets whose
boundaries are chosen once from a bounded sample and frozen as literals,
counts the rows of each bucket, and adds each bucket's offset to a
``row_number()`` partitioned by bucket. The result equals the global
numbering 1..N, and every bucket is numbered by its own task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered in one task when the whole input is small.
SINGLE_TASK_ROWS = 2_000_000
# Target rows per bucket when the input is large.
ROWS_PER_BUCKET = 2_000_000
# Sample rows drawn per bucket to place the boundaries.
SAMPLE_PER_BUCKET = 64


def surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    single_task_rows: int = SINGLE_TASK_ROWS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append ``name`` = 1..N in ascending ``order`` (NULLs first), as bigint.

    Rows tied on ``order`` are told apart by the remaining columns, so the
    numbering is reproducible on every evaluation of ``df``.
    """
    order = list(order)
    ties = [c for c in df.columns if c not in order]
    sort_cols = order + ties
    sort_exprs = [F.col(c).asc_nulls_first() for c in sort_cols]
    n = df.count()
    if n <= single_task_rows:
        w = Window.orderBy(*sort_exprs)
        return df.withColumn(name, F.row_number().over(w).cast("long"))

    buckets = max(2, math.ceil(n / rows_per_bucket))
    # Buckets are cut on the whole sort tuple, so even rows sharing one order
    # value (say a third of the table) spread over several buckets.
    boundaries = _sample_boundaries(df, sort_cols, buckets, n)
    bucket = _bucket_expr(df, sort_cols, boundaries)
    bucket_col = "__key_bucket"
    with_bucket = df.withColumn(bucket_col, bucket)
    counts = dict(with_bucket.groupBy(bucket_col).count().collect())
    offsets, running = [], 0
    for b in range(len(boundaries) + 1):
        offsets.append(running)
        running += counts.get(b, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(bucket_col) + 1)
    w = Window.partitionBy(bucket_col).orderBy(*sort_exprs)
    return with_bucket.withColumn(name, F.row_number().over(w).cast("long") + offset_of).drop(bucket_col)


def _sample_boundaries(df: DataFrame, order: list[str], buckets: int, n: int) -> list[tuple]:
    """Bucket boundaries from a bounded sample, sorted by Spark in the numbering order."""
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / n)
    sample = df.select(*order).sample(False, fraction, seed=17)
    rows = [tuple(r) for r in sample.orderBy(*[F.col(c).asc_nulls_first() for c in order]).collect()]
    if not rows:
        return []
    picked = []
    for i in range(1, buckets):
        b = rows[min(len(rows) - 1, (i * len(rows)) // buckets)]
        if not picked or b != picked[-1]:
            picked.append(b)
    return picked


def _bucket_expr(df: DataFrame, order: list[str], boundaries: list[tuple]) -> Column:
    """Index of the bucket holding the row: boundaries <= key, found by binary search."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c).alias(c) for c in order])

    def lit_struct(values):
        return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order, values)])

    def search(lo: int, hi: int) -> Column:
        # Buckets lo..hi; boundary i separates bucket i from bucket i+1.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < lit_struct(boundaries[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(boundaries))
