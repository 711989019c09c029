"""Keys and dependencies equal those found by comparing all pairs of rows."""

import random
from itertools import combinations

import pytest

from goldleaf.plans import dependencies
from goldleaf.plans.dependencies import minimal_dependencies
from goldleaf.sources.tables import read_table


def by_pairs(names, rows, most):
    """All pairs of rows, reduced to the sets of columns in which they agree."""
    # NULL and -0.0 equal themselves and 0.0 here, as in the library.
    distinct = list(set(rows))
    agree = {frozenset(c for c, x, y in zip(names, a, b) if x == y) for a, b in combinations(distinct, 2)}
    sets = [frozenset(s) for size in range(min(most, len(names)) + 1) for s in combinations(names, size)]
    holds = lambda s, c: not any(s <= same and c not in same for same in agree)
    minimal = lambda good: {s for s in good if not any(other < s for other in good)}
    out = {(s, c) for c in names for s in minimal([s for s in sets if c not in s and holds(s, c)])}
    return out | {(s, None) for s in minimal([s for s in sets if all(c in s or holds(s, c) for c in names)])}


def found(frame, most=3):
    rows = minimal_dependencies(frame, most)
    out = {(frozenset(columns), dependent) for columns, dependent in rows}
    assert len(out) == len(rows)
    assert all(columns == [c for c in frame.columns if c in columns] for columns, _ in rows)
    return out


@pytest.mark.parametrize("sample", [2, 1000])
def test_random_tables(spark, monkeypatch, sample):
    monkeypatch.setattr(dependencies, "agreements", lambda rows, real=dependencies.agreements: real(rows, sample))
    rng = random.Random(sample)
    names = ["id", "a.b", "name", "cost", "code"]
    for count, values in [(12, 3), (60, 40)]:
        rows = []
        for i in range(count):
            a = rng.choice([None, *range(values)])
            rows.append((i, a, rng.choice(["", None, "x", "X", "x "]), 0.0 if a is None else a % 3 - 0.5, str(a)))
        rows += rows[:3]
        for most in (1, 3):
            assert found(spark.createDataFrame(rows, "id int, `a.b` int, name string, cost double, code string"), most) == by_pairs(names, rows, most)


def test_one_contrary_pair_counts(spark):
    frame = spark.range(30_000).selectExpr("id", "id DIV 2 AS pair", "CASE WHEN id = 17 THEN -1 ELSE id DIV 4 END AS four")
    assert found(frame) == {(frozenset({"id"}), c) for c in ("pair", "four", None)}


def test_contradictions_in_kept_rows_spare_readings_of_the_table(spark, monkeypatch):
    tested = []
    monkeypatch.setattr(dependencies, "holding", lambda rows, tests, real=dependencies.holding: tested.extend(tests) or real(rows, tests))
    # Only one pair of rows contradicts that a pair number determines the rest, too few for a sample.
    frame = spark.range(30_000).selectExpr("id DIV 2 AS pair", "CASE WHEN id = 17 THEN -1 ELSE id DIV 4 END AS four", "id DIV 8 AS eight")
    assert found(frame) == {(frozenset({"pair"}), "eight"), (frozenset({"four"}), "eight"), (frozenset({"four", "pair"}), None)}
    assert tested == []


def test_large_tables_move_once_for_sets_with_a_column_in_common(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(dependencies, "LARGE_ROWS", 1_000)
    monkeypatch.setattr(dependencies, "holding", lambda rows, tests, real=dependencies.holding: moved.append((rows, tests)) or real(rows, tests))
    rng = random.Random(4)
    # With a, each of b and c determines the other.
    rows = [(i // 3, i % 3, (i + i // 3) % 3, rng.choice([None, "x", "y"])) for i in range(1_500)]
    frame = spark.createDataFrame(rows, "a int, b int, c int, d string")
    assert found(frame) == by_pairs(frame.columns, rows, 3)
    dealt = [(rows, tests) for rows, tests in moved if "RepartitionByExpression" in rows._jdf.queryExecution().logical().toString()]
    assert dealt and all(len(tests) > 1 for _, tests in dealt)
    for rows, tests in dealt:
        plan = rows.groupBy(*sorted(tests[0][0])).count()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1


def test_few_rows_or_columns(spark):
    schema = "a int, b string"
    empty = {(frozenset(), c) for c in ("a", "b", None)}
    assert found(spark.createDataFrame([], schema)) == empty == found(spark.createDataFrame([(None, "x")] * 3, schema))
    assert found(spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], schema)) == {(frozenset({"a", "b"}), None)}


@pytest.mark.parametrize("table", ["crm_product_info", "erp_cust_az12", "erp_px_cat_g1v2", "crm_sales_details"])
def test_raw_tables(spark, data_dir, table):
    rows = read_table(spark, f"{data_dir}/odd", table).limit(600)
    local = [tuple(r) for r in rows.collect()]
    frame = spark.createDataFrame(local, rows.schema)
    assert found(frame) == by_pairs(rows.columns, local, 3)
