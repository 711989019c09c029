"""The sales cube, the layout of the fact's files, change feeds of extracts, and numbers for ERP rows without a customer."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from goldleaf.plans.cube import BY, sales_by, update_cube
from goldleaf.plans.fact_files import COLUMNS, box_number, cluster_fact_files
from goldleaf.plans.loads import filled_warehouse
from goldleaf.plans import orphans
from goldleaf.plans.orphans import nearest_numbers
from goldleaf.plans.sales_files import apply_sales_files
from goldleaf.sources.tables import read_table


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return filled_warehouse(spark, f"{data_dir}/sf0.001", "storage")


def test_cube_answers_every_grouping(spark, data_dir, warehouse):
    update_cube(warehouse)
    for _ in range(2):
        apply_sales_files(warehouse, read_table(spark, f"{data_dir}/sf0.001", "sales_feed_lines"))
        update_cube(warehouse)
    assert warehouse.parts("gold", "sales_cube")
    customers = warehouse.table("gold", "dim_customers").select("customer_key", "customer_id", "country")
    products = warehouse.table("gold", "dim_products").select("product_key", "category")
    rows = warehouse.table("gold", "fact_sales").join(customers, "customer_key", "left").join(products, "product_key", "left").toPandas()
    rows["month"] = [d and d.replace(day=1) for d in rows["order_date"]]
    expected = {}
    for mask in range(8):
        names = [c for i, c in enumerate(BY) if mask >> i & 1]
        cells = {}
        for r in rows.to_dict("records"):
            place = tuple(r[c] if c in names and isinstance(r[c], (str, type(r["month"]))) and r[c] == r[c] else None for c in BY)
            cell = cells.setdefault(place, [0.0, 0, set()])
            cell[0] += 0 if r["sales_amount"] != r["sales_amount"] else r["sales_amount"]
            cell[1] += 1
            cell[2] |= {r["customer_id"]} if r["customer_id"] == r["customer_id"] else set()
        expected |= {(",".join(names), *place): cell for place, cell in cells.items()}
    for _ in range(2):
        found = {tuple(r)[:4]: r for r in sales_by(warehouse.table("gold", "sales_cube")).collect()}
        assert found.keys() == expected.keys()
        for place, (revenue, lines, who) in expected.items():
            row = found[place]
            assert (row.revenue or 0, row.lines) == (pytest.approx(revenue), lines)
            assert abs(row.approx_customers - len(who)) <= 0.05 * len(who)
        update_cube(warehouse, rebuild=True)


def test_every_file_covers_a_part_of_each_column(warehouse):
    before = Counter(warehouse.table("gold", "fact_sales").collect())
    files = cluster_fact_files(warehouse, 27).collect()
    fact = warehouse.table("gold", "fact_sales")
    assert Counter(fact.collect()) == before and len(files) == 27
    assert max(r.rows for r in files) <= 2 * sum(before.values()) / 27
    for column in COLUMNS:
        values = [r[0] for r in fact.select(column).distinct().collect() if r[0] is not None]
        spans = [(r[f"min_{column}"], r[f"max_{column}"]) for r in files if r[f"min_{column}"] is not None]
        assert sum(a <= v <= b for v in values for a, b in spans) / len(values) / 27 < 0.5


def test_a_common_customer_is_spread_over_files(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).cast("bigint").alias("customer_key"),
        F.lit(None).cast("bigint").alias("product_key"), F.lit(None).cast("date").alias("order_date"), "id",
    )
    sizes = [r["count"] for r in rows.groupBy(box_number(rows, 10).alias("box")).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 4_000
    assert box_number(rows.limit(0), 10) is not None


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_nearest_numbers_are_those_of_all_pairs(spark, most):
    rng = random.Random(5)
    numbers = [f"CU{rng.randrange(4000):06d}" for _ in range(150)] + ["A", "AB", "ABC", " x ", "", None]
    typed = []
    for number in rng.sample(numbers[:150], 60):
        text = list(number)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "0", "7", "c"])
        typed.append("".join(text) + rng.choice(["", " "]))
    typed = sorted({*typed, "", " ", "a", "b", "xyz", "cu"}) + [None]
    orphans = spark.createDataFrame([(s, t) for t in typed for s in ("demographics", "locations")], "source string, cid string")
    found = {tuple(r) for r in nearest_numbers(orphans, spark.createDataFrame([(n,) for n in numbers], "customer_key string"), most).collect()}
    known, expected = {n.strip().upper() for n in numbers if n and n.strip()}, set()
    for text in typed:
        if text and text.strip():
            far = {n: edits(text.strip().upper(), n) for n in known}
            best = [n for n, d in far.items() if d == min(far.values()) <= most]
            expected |= {(s, text, n, far[n], len(best)) for n in best for s in ("demographics", "locations")}
    assert found == expected


def test_shortened_numbers_are_never_broadcast_by_estimate(spark, monkeypatch):
    plans = []

    def kept(frame, name, real=orphans.stored):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return real(frame, name)

    monkeypatch.setattr(orphans, "stored", kept)
    monkeypatch.setattr(orphans, "fits_broadcast", lambda frame: False)
    asked = spark.createDataFrame([("locations", "CU-12")], "source string, cid string")
    found = nearest_numbers(asked, spark.createDataFrame([("CU12",), ("CU99",)], "customer_key string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in found.collect()] == [("locations", "CU-12", "CU12", 1, 1)]
    by_part = [p for p in plans if "Join [part" in p]
    assert by_part and not any("BroadcastHashJoin [part" in p for p in by_part)
