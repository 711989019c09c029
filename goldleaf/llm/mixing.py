"""A training mix: documents drawn from their sources to target weights.

Sources form a tree, such as domain, language and source. A token budget flows
from the root to the leaves in proportion to the weights of siblings. No branch
gets more than its documents hold in ``epochs`` passes; what it cannot take
goes to its siblings first, and only what all of them together cannot take goes
to the level above. A leaf then gives whole passes over its documents and, for
the rest of its budget, the first documents of one more pass. Every pass has an
order of its own, derived from the seed.

Only DataFrame operations are used. The documents are read twice and never
shuffled: a leaf's last pass is cut at a position in its order, which is found
from counts per range of positions, so a leaf may hold any share of all rows.

Null levels are a branch of their own. A null or empty text has no tokens; it
comes with every whole pass. Repeated rows are different documents that are
taken or left together. Weights default to 1; a branch of weight 0 gets nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import read, sized, stored

#: Ranges of positions for which tokens are counted, as a power of two.
RANGES = 12

#: Weights of the mix: groups of sources, then languages.
LEVELS = ("domain", "lang", "source")
WEIGHTS = {
    ("group0",): 0.4, ("group1",): 0.3, ("group2",): 0.2, ("group3",): 0.1,
    **{(f"group{k}", lang): share for k in range(4) for lang, share in (("en", 0.4), ("de", 0.2), ("fr", 0.2), ("es", 0.2))},
}


def source_group() -> Column:
    """The domain of a source: sources are numbered, and dealt to four groups."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1).try_cast("bigint")
    return F.concat(F.lit("group"), F.coalesce(number % 4, F.lit(0)).cast("string"))


def _weight(path: list[Column], weights: dict[tuple, float]) -> Column:
    own = {key: value for key, value in weights.items() if len(key) == len(path)}
    return reduce(
        lambda rest, item: F.when(reduce(Column.__and__, (c.eqNullSafe(F.lit(v)) for c, v in zip(path, item[0], strict=True))), item[1]).otherwise(rest),
        own.items(),
        F.lit(1.0),
    )


def budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], tokens: float) -> DataFrame:
    """``leaves`` (levels, ``most`` tokens) with ``budget``, shared out level by level.

    Among siblings the budget fills every branch at a speed in proportion to its
    weight until the branch is full; ``level`` is where the budget runs out.
    """
    plan = leaves.withColumn("budget", F.lit(float(tokens)))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        nodes = plan.groupBy(*path).agg(F.sum("most").alias("__most"), F.first("budget").alias("__budget"))
        nodes = nodes.withColumn("__weight", _weight([F.col(c) for c in path], weights)).filter("__weight > 0")
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        filling = siblings.orderBy(F.col("__most") / F.col("__weight"), *path)
        before = F.coalesce(F.sum("__most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_ = F.sum("__weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("__level", (F.col("__budget") - before) / open_)
        nodes = nodes.withColumn("__share", F.least("__most", F.col("__weight") * F.max("__level").over(siblings)))
        nodes = nodes.select(*(F.col(c).alias(f"__{c}") for c in path), "__share")
        same = reduce(Column.__and__, (plan[c].eqNullSafe(nodes[f"__{c}"]) for c in path))
        plan = plan.join(nodes, same).withColumn("budget", F.greatest("__share", F.lit(0.0))).select(*leaves.columns, "budget")
    return plan


def mix(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple, float],
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """``documents`` as often as the mix takes them, with ``epoch`` (from 1) and ``position`` in that epoch's order.

    The budget is ``share`` of all tokens (words between white space).
    ``levels`` names the levels of the tree, from the root, and gives their values.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    documents = documents.select([c for c in documents.columns if c.lower() not in ("epoch", "position")])
    placed = documents.withColumns(dict(zip(names, levels.values(), strict=True)))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    counted = stored(placed.select("doc_id", *names, tokens.alias("tokens")), "tokens")

    leaves = stored(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves.withColumn("most", F.col("tokens") * float(epochs)), names, weights, share * total)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("int"))
    plan = stored(plan.withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens")).drop("tokens", "most", "budget"), "budgets")

    def planned(frame: DataFrame, leaf: DataFrame) -> DataFrame:
        renamed = leaf.withColumnsRenamed({c: f"{c}_" for c in names})
        same = reduce(Column.__and__, (frame[c].eqNullSafe(renamed[f"{c}_"]) for c in names))
        return frame.join(sized(renamed, 200), same).drop(*(f"{c}_" for c in names))

    def position(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))

    # Where the last, partial pass of each leaf ends: first the range of positions, then the position.
    last = planned(counted, plan.filter("rest >= 1")).withColumn("position", position(F.col("passes") + 1))
    last = last.withColumn("range", F.shiftright("position", 64 - RANGES))
    ranges = last.groupBy(*names, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    order = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    ranges = ranges.filter("before < rest AND before + tokens >= rest")
    ranges = ranges.select(*names, F.col("range").alias("cut"), (F.col("rest") - F.col("before")).alias("left"))
    inside = planned(last.drop("rest"), stored(ranges, "ranges")).filter(F.col("range") == F.col("cut"))
    order = Window.partitionBy(*names).orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).filter("before < left")
    ends = inside.groupBy(*names).agg(F.max("position").alias("end")).withColumnsRenamed({c: f"{c}_" for c in names})
    same = reduce(Column.__and__, (plan[c].eqNullSafe(ends[f"{c}_"]) for c in names))
    plan = stored(plan.join(ends, same, "left").select(*names, "passes", "end"), "mix")

    drawn = planned(placed, plan)
    taken = F.coalesce(position(F.col("passes") + 1) <= F.col("end"), F.lit(False)).cast("int")
    drawn = drawn.withColumn("__times", F.col("passes") + taken).filter("__times > 0")
    drawn = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return drawn.withColumn("position", position(F.col("epoch"))).select(*documents.columns, "epoch", "position")


def corpus_mix(documents: DataFrame) -> DataFrame:
    """The configured mix of ``documents``."""
    return mix(documents, {"domain": source_group(), "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of ``folder`` the configured mix takes, and in which epochs."""
    mixed = corpus_mix(read(spark, folder, "documents"))
    return mixed.select("doc_id", source_group().alias("domain"), "lang", "source", "epoch", "position")
