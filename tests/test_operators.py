"""Operators against brute-force versions on small inputs built here."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from goldleaf.operators.graph import connected_components
from goldleaf.operators.joins import lookup
from goldleaf.operators.keys import surrogate_key
from goldleaf.operators.ranking import count_below, top_k_with_ties
from goldleaf.operators.versions import close_versions, latest_per_key, version_conflicts
from goldleaf.plans.gold import sales_with_dimensions

D = dt.date


def test_latest_per_key_null_dates_lose(spark):
    df = spark.createDataFrame(
        [(1, D(2020, 1, 1), "a"), (1, D(2020, 2, 1), "b"), (1, None, "c"), (2, None, "d")],
        "id long, d date, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], "d").collect())
    assert got == [(1, D(2020, 2, 1), "b"), (2, None, "d")]


def test_close_versions(spark):
    df = spark.createDataFrame(
        [(1, "K", D(2020, 1, 1)), (2, "k ", D(2020, 3, 1)), (3, "K", D(2021, 1, 1)), (4, "Z", None)],
        "id long, key string, start date",
    )
    out = close_versions(df, F.upper(F.rtrim("key")), "start", "end", ["id"])
    got = {r["id"]: r["end"] for r in out.collect()}
    assert got == {1: D(2020, 2, 29), 2: D(2020, 12, 31), 3: None, 4: None}


def test_close_versions_tied_starts(spark):
    df = spark.createDataFrame([(2, "K", D(2020, 1, 1)), (1, "K", D(2020, 1, 1))], "id long, key string, start date")
    got = {r["id"]: r["end"] for r in close_versions(df, F.col("key"), "start", "end", ["id"]).collect()}
    assert got == {1: D(2019, 12, 31), 2: None}


def test_version_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "K", D(2020, 1, 1), D(2019, 1, 1)), (2, "K", D(2020, 3, 1), D(2021, 6, 1)), (3, "K", D(2021, 1, 1), None)],
        "id long, key string, start date, stop date",
    )
    got = {r["id"]: r["issue"] for r in version_conflicts(df, F.col("key"), "start", "stop", ["id"]).collect()}
    assert got == {1: "end_before_start", 2: "overlaps_next"}


def _brute_numbering(rows, order_idx):
    def k(r):
        return tuple((r[i] is not None, r[i]) for i in order_idx) + tuple((v is not None, v) for v in r)

    return {r: i + 1 for i, r in enumerate(sorted(rows, key=k))}


def test_surrogate_key_bucketed_equals_global_numbering(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randint(0, 40)]), rng.randint(0, 5), f"r{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    expected = _brute_numbering(rows, [0, 1])
    for single, per_bucket in [(10_000, 10_000), (10, 37)]:
        got = surrogate_key(df, ["a", "b"], "k", single_task_rows=single, rows_per_bucket=per_bucket)
        numbered = {(r["a"], r["b"], r["c"]): r["k"] for r in got.collect()}
        assert numbered == expected
        assert dict(got.dtypes)["k"] == "bigint"


def test_surrogate_key_hot_value(spark):
    # A third of the rows share one key value.
    rows = [(7, f"x{i}") for i in range(300)] + [(i, f"y{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "a int, c string")
    got = surrogate_key(df, ["a"], "k", single_task_rows=10, rows_per_bucket=50)
    keys = sorted(r["k"] for r in got.collect())
    assert keys == list(range(1, 901))


def test_count_below_both_paths(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randint(0, 30)]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    present = [v for v in values if v is not None]
    for threshold in (10_000, 5):
        import goldleaf.operators.ranking as ranking

        saved = ranking.SINGLE_TASK_ROWS, ranking.ROWS_PER_BUCKET
        ranking.SINGLE_TASK_ROWS, ranking.ROWS_PER_BUCKET = threshold, max(threshold, 4)
        try:
            got = {r["id"]: r["below"] for r in count_below(df, "v", "below").collect()}
        finally:
            ranking.SINGLE_TASK_ROWS, ranking.ROWS_PER_BUCKET = saved
        for i, v in enumerate(values):
            assert got[i] == (None if v is None else sum(1 for x in present if x < v))


def test_top_k_with_ties(spark):
    vals = [10, 9, 9, 8, 8, 8, 7, None, 1]
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(vals)], "id int, v double")
    got = sorted((r["id"], r["rank"]) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]


def test_lookup_strategies_agree(spark):
    rng = random.Random(11)
    # Key 1 is hot: it holds a third of the left rows.
    left_rows = [(i, 1 if i % 3 == 0 else rng.choice([None, 2, 3, 4, 5, 99])) for i in range(600)]
    right_rows = [(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n"), (4, "d")]
    left = spark.createDataFrame(left_rows, "id int, k int")
    right = spark.createDataFrame(right_rows, "rk int, v string")
    plain = left.join(right, left["k"] == right["rk"], "left").select("id", "v").collect()
    expected = sorted((r["id"], r["v"]) for r in plain)
    for broadcast_bytes in (10**9, 0):
        got = lookup(left, right, F.col("k"), F.col("rk"), broadcast_bytes=broadcast_bytes, hot_share=0.2)
        assert sorted((r["id"], r["v"]) for r in got.select("id", "v").collect()) == expected


def test_lookup_reads_replaced_files(spark, scratch):
    """A lookup in the same session sees a dimension file that was replaced in place."""
    left = spark.createDataFrame([(1,)], "k int")
    for value in ("old", "new"):
        spark.createDataFrame([(1, value)], "rk int, v string").write.mode("overwrite").parquet(scratch + "/dim")
        for limit in (10**9, 0):
            right = spark.read.parquet(scratch + "/dim")
            assert [r.v for r in lookup(left, right, F.col("k"), F.col("rk"), broadcast_bytes=limit).collect()] == [value]


def test_large_dimensions_need_one_scan_of_the_lines(spark, scratch):
    """With both dimensions too large to broadcast, the order lines are read once and no row is lost."""
    lines = [(f"SO{i}", 7 if i % 3 == 0 else i % 50, "P1" if i % 2 else f"p{i % 9} ") for i in range(3000)]
    spark.createDataFrame(lines, "sales_order_num string, sales_customer_id bigint, sales_product_key string").write.parquet(scratch + "/lines")
    sales = spark.read.parquet(scratch + "/lines")
    customers = spark.createDataFrame([(i, f"c{i}") for i in range(40)], "customer_id bigint, country string")
    products = spark.createDataFrame([(f"P{i}", f"n{i}") for i in range(1, 6)], "product_number string, product_name string")
    joined = sales_with_dimensions(sales, customers, products, ["country"], ["product_name"], broadcast_bytes=0)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Union" not in plan
    expected = sorted(
        (o, f"c{c}" if c < 40 else None, f"n{p.strip()[1:]}" if p.strip()[1:] in "12345" else None) for o, c, p in lines
    )
    got = [(r.sales_order_num, r.c_country, r.p_product_name) for r in joined.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_lookup_with_range_condition(spark):
    left = spark.createDataFrame([(1, "A", D(2020, 5, 1)), (2, "A", None), (3, "B", D(2020, 1, 1))], "id int, k string, d date")
    right = spark.createDataFrame(
        [("A", D(2020, 1, 1), D(2020, 6, 1), 10), ("A", D(2020, 6, 2), None, 20)], "rk string, s date, e date, v int"
    )
    cond = (F.col("s") <= F.col("d")) & (F.col("e").isNull() | (F.col("d") <= F.col("e")))
    got = sorted(tuple(r) for r in lookup(left, right, F.col("k"), F.col("rk"), extra=cond).select("id", "v").collect())
    assert got == [(1, 10), (2, None), (3, None)]


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(2)
    nodes = list(range(200))
    # A long chain plus random links.
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(80)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _brute_components(nodes, edges)


def test_window_free_rank_agrees_with_window(spark):
    df = spark.range(50).select(F.col("id"), (F.col("id") % 7).cast("double").alias("v"))
    a = {r["id"]: r["rank"] for r in top_k_with_ties(df, "v", 10).collect()}
    w = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc()))).filter("rank <= 10")
    assert a == {r["id"]: r["rank"] for r in w.collect()}
