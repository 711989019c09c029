"""Customer numbers that ERP rows without a customer most likely mean.

Numbers are typed by hand in the ERP, so a row that matches no customer is often one or two characters off. Two texts within
k edits of each other become equal when at most k characters are deleted from each. So both sides are joined on all texts
that such deletions leave, which finds every near pair without comparing all numbers, however alike their beginnings are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.text import norm
from goldleaf.operators.joins import fits_broadcast
from goldleaf.plans.checks import erp_orphan_rows
from goldleaf.plans.context import open_silver
from goldleaf.session import stored

MAX_EDITS = 2


def shortened(text: Column, deletions: int) -> Column:
    """All distinct texts that up to ``deletions`` deleted characters leave of ``text``."""

    def without_one(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, 1, i - 1), F.substr(t, i + 1)))

    every = last = F.array(text)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        every = F.concat(every, last)
    return F.array_distinct(every)


def joined(rows: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """``rows`` joined to ``few``, which is only broadcast when its counted rows are small enough.

    Spark's own estimate takes no notice of the rows that an explode adds, and would broadcast far too much.
    """
    return rows.join(F.broadcast(few) if fits_broadcast(few) else few.hint("merge"), on)


def within(typed: DataFrame, numbers: DataFrame, edits: int) -> DataFrame:
    """Pairs of ``typed`` texts and customer numbers that are at most ``edits`` apart."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        # Hashes of the shortened texts are enough to meet by: the distance is computed for every pair that meets.
        return rows.select(name, F.explode(F.transform(shortened(F.col(name), edits), lambda x: F.xxhash64(x))).alias("part"))

    pairs = joined(parts(numbers, "customer_number"), stored(parts(typed, "typed"), "typed"), "part")
    return pairs.filter(F.levenshtein("typed", "customer_number") <= edits).select("typed", "customer_number").distinct()


def nearest_numbers(orphans: DataFrame, customers: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each ``source`` and ``cid``, the customer numbers with the fewest edits, if ``max_edits`` are enough.

    Numbers are compared without outer spaces and in upper case; ties are all kept and counted in ``candidates``. NULL
    and empty texts match nothing. Each distance is tried in turn, only for texts that have no nearer number.
    """
    numbers = stored(customers.select(norm("customer_key").alias("customer_number")).filter("customer_number != ''").distinct(), "numbers")
    asked = stored(orphans.select("source", "cid", norm("cid").alias("typed")).filter("typed != ''"), "orphans")
    left, found = asked.select("typed").distinct(), []
    for edits in range(max_edits + 1):
        near = stored(within(left, numbers, edits).withColumn("edits", F.lit(edits)), "near")
        found.append(near)
        left = left.join(near.select("typed").distinct(), "typed", "left_anti")
    tied = reduce(DataFrame.unionAll, found).withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("typed")))
    return joined(tied, asked, "typed").select("source", "cid", "customer_number", "edits", "candidates")


def erp_orphan_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Likeliest customer numbers for the ERP rows in ``root`` that match no customer."""
    silver = open_silver(spark, root)
    return nearest_numbers(erp_orphan_rows(silver.customers, silver.demographics, silver.locations), silver.customers)
