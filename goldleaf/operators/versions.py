"""Record-version operators: newest row per key, and SCD type-2 validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions._cols import as_col


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the newest row per key by ``order``; NULL ``order`` values lose.

    Ties are broken by the remaining columns so the pick is reproducible.
    The ``row_number() ... == 1`` shape lets Spark insert a partial
    WindowGroupLimit before the shuffle, so a key holding a large share of the
    rows is cut to one row per input partition before it moves.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others]
    )
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def close_versions(
    df: DataFrame,
    version_key: Column | str,
    start: str,
    end: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Set ``end`` to the next version's start minus one day; NULL for the latest.

    Versions of one entity share ``version_key``; they are ordered by
    ``start`` (NULL first) and then by ``tie_breakers``. The column ``end``
    is replaced in place, keeping the column order.
    """
    w = Window.partitionBy(as_col(version_key)).orderBy(
        F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breakers]
    )
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def version_conflicts(
    df: DataFrame,
    version_key: Column | str,
    start: str,
    end: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Rows whose stated ``end`` is before their own start or reaches the next start.

    Adds ``issue``: 'end_before_start' or 'overlaps_next'; rows with neither
    are dropped.
    """
    w = Window.partitionBy(as_col(version_key)).orderBy(
        F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breakers]
    )
    nxt = F.lead(F.col(start)).over(w)
    issue = F.when(F.col(end) < F.col(start), F.lit("end_before_start")).when(
        nxt.isNotNull() & (F.col(end) >= nxt), F.lit("overlaps_next")
    )
    return df.withColumn("issue", issue).filter(F.col("issue").isNotNull())
