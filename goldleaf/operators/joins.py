"""Lookup joins that pick their strategy from measured sizes.

A lookup adds columns of a lookup table (a dimension) to every row of a (large) event
table. The lookup side's rows are counted first:

* if its estimated size fits ``broadcast_bytes`` it is broadcast and the event
  side never shuffles;
* otherwise both sides are shuffled by the join key, once. Keys that hold more
  than ``hot_share`` of the event rows are salted: their event rows are dealt to
  ``SALTS`` tasks, and their lookup rows are copied to each of these.

Nothing is cached, so a lookup always sees the current input files. NULL keys
never match, duplicate lookup keys multiply rows, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table, in estimated bytes, that is broadcast to every task.
BROADCAST_BYTES = 64 * 1024 * 1024
# A join key holding more than this share of the event rows is split off.
HOT_SHARE = 0.01
# Tasks that the event rows of a hot key are dealt to.
SALTS = 64
# Fewest sampled rows trusted to find hot keys; smaller inputs are counted in full.
MIN_SAMPLE = 10_000


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory row width from the schema (strings count 24 bytes)."""
    total = 16
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            total += 24
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            total += 64
        elif isinstance(t, (T.BooleanType, T.ByteType)):
            total += 1
        elif isinstance(t, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
            total += 4
        else:
            total += 8
    return total


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Count the rows and compare the estimated size with the limit."""
    return df.count() * estimated_row_bytes(df) <= limit_bytes


def hot_keys(df: DataFrame, key: Column, share: float = HOT_SHARE, fraction: float = 0.01) -> list:
    """Join-key values holding more than ``share`` of the rows (at most 1/share values).

    Keys are counted on a ``fraction`` sample; which keys get split off only
    affects speed, never the join result, so a sample is enough. Inputs too
    small for a meaningful sample are counted in full. Only the hot keys
    reach the driver.
    """
    keys = df.select(key.alias("__k"))
    for f in (fraction, 1.0):
        part = keys if f >= 1.0 else keys.sample(False, f, seed=29)
        counted = part.groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
        total = counted.agg(F.sum("__n").alias("total")).first()["total"] or 0
        if total >= MIN_SAMPLE or f >= 1.0:
            hot = counted.filter((F.col("__n") > F.lit(share * total)) & F.col("__k").isNotNull())
            return [r["__k"] for r in hot.select("__k").collect()]
    return []


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_share: float = HOT_SHARE,
    extra: Column | None = None,
    measure: bool = True,
    hot: list | None = None,
) -> DataFrame:
    """Join ``right`` onto ``left`` where ``left_key == right_key`` (and ``extra``).

    With ``measure`` off, no size is measured and Spark's planner chooses
    from its file-size estimate, revised at run time by adaptive execution;
    that suits joins between tables of similar size, where a shuffle is
    expected anyway.

    ``left_key`` must reference only ``left`` columns and ``right_key`` only
    ``right`` columns; both are evaluated into hidden columns so the match
    can be on a derived form (such as a case-folded key). ``extra`` is a
    further condition over columns of both sides, such as a date range.
    ``hot`` gives the hot values of ``left_key`` where the caller knows them;
    otherwise they are found from ``left``, which is read once more for it.
    """
    lk, rk = "__lk", "__rk"
    lhs = left.withColumn(lk, left_key)
    rhs = right.withColumn(rk, right_key)
    cond = F.col(lk) == F.col(rk)
    if extra is not None:
        cond = cond & extra
    if not measure:
        return lhs.join(rhs, cond, how).drop(lk, rk)
    if fits_broadcast(right, broadcast_bytes):
        return lhs.join(F.broadcast(rhs), cond, how).drop(lk, rk)

    hot = hot_keys(lhs, F.col(lk), hot_share) if hot is None else hot
    if not hot:
        return lhs.join(rhs, cond, how).drop(lk, rk)
    # The salt comes from the row itself, so a repeated task deals its rows the same way.
    salt = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in left.columns)), F.lit(SALTS)).cast("int")
    every = F.sequence(F.lit(0), F.lit(SALTS - 1))
    lhs = lhs.withColumn("__ls", F.when(F.col(lk).isin(hot), salt).otherwise(0))
    rhs = rhs.withColumn("__rs", F.explode(F.when(F.col(rk).isin(hot), every).otherwise(F.array(F.lit(0)))))
    return lhs.join(rhs, cond & (F.col("__ls") == F.col("__rs")), how).drop(lk, rk, "__ls", "__rs")


def present_keys(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Distinct non-NULL key values of a large table.

    Used before semi and anti joins: the distinct is combined map-side, so a
    key with millions of rows crosses the network once per task.
    """
    return df.select(key.alias(name)).filter(F.col(name).isNotNull()).distinct()
