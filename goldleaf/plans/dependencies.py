"""Keys and dependencies between the columns of the raw tables, whose sources declare none.

A set of columns determines another column if rows that are equal in the set are equal there too. Sets are tried by size,
so only minimal ones are tested. One reading of the table keeps all rows of some values of each column. What these rows
contradict is wrong for the whole table as well, and each contradiction found rules out many sets at once. Whatever is left is
tested on all rows, by one aggregation for each set. In large tables, sets with a column in common are tested after one
exchange by that column, so the table is not moved once for each set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.joins import HOT_SHARE, hot_keys
from goldleaf.session import run_folder
from goldleaf.sources.schemas import FEED_ORDER
from goldleaf.sources.tables import read_table

MAX_COLUMNS = 3
# Rows in each sample of pairs. Samples only save tests, they never decide that a dependency holds.
SAMPLE_ROWS = 1_000
# Sets tested in one Spark job.
SETS_PER_JOB = 16
DEPENDENCY_SCHEMA = "table_name string, determinant array<string>, dependent string"

# From this many rows on, one in PROBE values of each column is kept with all its rows; of smaller tables, more values are.
LARGE_ROWS = 2_000_000
PROBE = 64

Columns = frozenset[str]
Test = tuple[Columns, list[str]]


def kept_values(rows: DataFrame, share: int) -> DataFrame:
    """All rows of one in ``share`` values of each column, with columns named ``c0``, ``c1``, ...

    ``kept`` is the number of the column whose value was taken. Rows are stored by it, so that those of one column can be read
    alone. With a share of 1, all rows are kept for each column, and storing copies of them would spare nothing.
    """
    named = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    if share == 1:
        return named.withColumn("kept", F.explode(F.array(*map(F.lit, range(len(named.columns))))))
    taken = [F.when(F.pmod(F.xxhash64(c), F.lit(share)) == 0, F.lit(i)) for i, c in enumerate(named.columns)]
    kept = named.filter(F.coalesce(*taken).isNotNull()).withColumn("kept", F.explode(F.array(*taken))).filter("kept IS NOT NULL")
    path = run_folder(rows.sparkSession, "kept-values")
    kept.write.partitionBy("kept").parquet(path)
    return rows.sparkSession.read.schema(kept.schema).parquet(path)


def agreements(kept: DataFrame, sample_rows: int = SAMPLE_ROWS) -> set[int]:
    """Sets of columns in which some two sampled rows agree, while they differ in all others; bit i stands for column i.

    One sample for each column takes all rows of some of its values, so that rows with a rare value in common meet too.
    """
    columns = kept.columns[:-1]
    samples = []
    for i, count in kept.groupBy("kept").count().collect():
        some = F.pmod(F.xxhash64(f"c{i}", F.lit(i)), F.lit(max(1, count // sample_rows))) == 0
        samples.append(kept.filter((F.col("kept") == i) & some).limit(sample_rows).select("kept", *[F.xxhash64(c) for c in columns]))
    taken = np.array(reduce(DataFrame.unionAll, samples).collect() if samples else [], dtype=np.int64).reshape(-1, len(columns) + 1)
    masks: set[int] = set()
    for i in range(len(columns)):
        values = taken[taken[:, 0] == i, 1:]
        for n in range(1, len(values)):
            masks.update(np.unique((values[n:] == values[:-n]) @ (1 << np.arange(len(columns)))).tolist())
    return masks


def group_agreements(kept: DataFrame, sets: list[tuple[int, list[int]]]) -> set[int]:
    """For groups of rows that are equal in a set of columns, all columns in which the whole group agrees.

    Two rows of the group differ in each other column, so nothing the group agrees in determines that one. ``sets`` gives the
    columns of each set, after the column whose kept values are read for it.
    """
    answers = []
    for by, columns in sets:
        others = [i for i in range(len(kept.columns) - 1) if i not in columns]
        hashes = [F.xxhash64(f"c{i}") for i in others]
        mask = F.lit(sum(1 << i for i in columns))
        for i, h in zip(others, hashes):
            mask = mask + F.when(F.min(h) == F.max(h), F.lit(1 << i)).otherwise(0)
        groups = kept.filter(F.col("kept") == by).groupBy(*[f"c{i}" for i in columns])
        answers.append(groups.agg(mask.alias("mask")).agg(F.collect_set("mask")))
    return {mask for row in reduce(DataFrame.unionAll, answers).collect() for mask in row[0]}


def holding(rows: DataFrame, tests: list[Test]) -> list[Test]:
    """Those of the ``tests`` that hold for all ``rows``, each with the columns that its set determines there.

    Sets are compared by their values, dependent columns by 64-bit hashes: a wrong dependency would pass only if all pairs
    of rows that contradict it had equal hashes.
    """
    out = []
    for start in range(0, len(tests), SETS_PER_JOB):
        job = tests[start : start + SETS_PER_JOB]
        answers = []
        for number, (columns, dependents) in enumerate(job):
            hashes = [F.xxhash64(F.col(f"`{c}`")) for c in dependents]
            groups = rows.groupBy(*[F.col(f"`{c}`") for c in sorted(columns)])
            single = groups.agg(*[(F.min(h) == F.max(h)).alias(f"single{i}") for i, h in enumerate(hashes)])
            # Without any rows, every dependency holds.
            holds = [F.coalesce(F.every(f"single{i}"), F.lit(True)) for i in range(len(hashes))]
            answers.append(single.agg(F.array(*holds).alias("holds")).select(F.lit(number).alias("number"), "holds"))
        for number, holds in reduce(DataFrame.unionAll, answers).collect():
            columns, dependents = job[number]
            out.append((columns, [c for c, true in zip(dependents, holds) if true]))
    return [(columns, dependents) for columns, dependents in out if dependents]


def determined(rows: DataFrame, tests: list[Test], values: dict[str, int], often_null: set[str]) -> Iterator[tuple[Columns, str]]:
    """Those of the ``tests``, a set with columns that it may determine, that hold for all rows.

    With ``values``, the number of kept values of each column, sets are tested together by the column in them with the most.
    They share one exchange by that column, unless single values or NULL hold much of the table.
    """
    together: dict[str | None, list[Test]] = {}
    for columns, dependents in tests:
        together.setdefault(max(sorted(columns), key=values.get) if values and columns else None, []).append((columns, dependents))
    for by, own in together.items():
        dealt = rows
        if by is not None and len(own) > 1 and by not in often_null:
            key = F.col(f"`{by}`")
            if not hot_keys(rows.filter(key.isNotNull()), key):
                dealt = rows.repartition(key)
        yield from ((columns, c) for columns, dependents in holding(dealt, own) for c in dependents)


def minimal_dependencies(rows: DataFrame, max_columns: int = MAX_COLUMNS) -> list[tuple[list[str], str | None]]:
    """Minimal sets of up to ``max_columns`` columns with a column each determines, or None where the set identifies rows.

    NULL equals NULL, and texts are compared exactly. Copies of a row don't matter. In an empty table, and where all rows are
    equal, the empty set determines every column and identifies rows.
    """
    names = rows.columns
    count, *filled = rows.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in names]).first()
    often_null = {c for c, n in zip(names, filled) if count - n >= HOT_SHARE * count}
    share = min(PROBE, max(1, count * PROBE // LARGE_ROWS))
    kept = kept_values(rows, share)
    value = F.coalesce(*[F.when(F.col("kept") == i, F.xxhash64(f"c{i}")) for i in range(len(names))])
    found_values = dict(kept.groupBy("kept").agg(F.approx_count_distinct(value)).collect())
    values = {c: found_values.get(i, 0) for i, c in enumerate(names)}
    seen: set[Columns] = set()
    found: dict[str, list[Columns]] = {c: [] for c in names}

    def learn(masks: set[int]) -> None:
        seen.update(frozenset(c for i, c in enumerate(names) if mask >> i & 1) for mask in masks)

    def follows(columns: Columns, dependent: str) -> bool:
        return any(known <= columns for known in found[dependent])

    def open_ones(columns: Columns) -> list[str]:
        ones = [c for c in names if c not in columns and not follows(columns, c)]
        return [c for c in ones if not any(columns <= same and c not in same for same in seen)]

    learn(agreements(kept))
    for size in range(min(max_columns, len(names)) + 1):
        # A set with a column that follows from its others determines no more than they do.
        sets = [s for s in map(frozenset, combinations(names, size)) if not any(follows(s - {c}, c) for c in s)]
        untried = sets if size else []
        while untried := [s for s in untried if open_ones(s)]:
            job, untried = untried[:SETS_PER_JOB], untried[SETS_PER_JOB:]
            learn(group_agreements(kept, [(names.index(max(sorted(s), key=values.get)), [names.index(c) for c in sorted(s)]) for s in job]))
        tests = [(s, open_ones(s)) for s in sets if open_ones(s)]
        if share == 1 and size:
            # All rows were kept, and nothing in them contradicts these.
            holds = [(s, c) for s, dependents in tests for c in dependents]
        else:
            holds = list(determined(rows, tests, values if count >= LARGE_ROWS else {}, often_null))
        for columns, dependent in holds:
            found[dependent].append(columns)
    keys: list[Columns] = []
    for size in range(min(max_columns, len(names)) + 1):
        for columns in map(frozenset, combinations(names, size)):
            if all(c in columns or follows(columns, c) for c in names) and not any(key <= columns for key in keys):
                keys.append(columns)
    out = [(columns, dependent) for dependent, sets in found.items() for columns in sets] + [(key, None) for key in keys]
    return [([c for c in names if c in columns], dependent) for columns, dependent in out]


def raw_table_dependencies_job(spark: SparkSession, root: str, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Keys and dependencies of each raw table in ``root``."""
    out = [(t, *found) for t in FEED_ORDER for found in minimal_dependencies(read_table(spark, root, t), max_columns)]
    return spark.createDataFrame(out, DEPENDENCY_SCHEMA)
