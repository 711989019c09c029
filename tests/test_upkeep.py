"""Lasting views, erased customers and stable keys of the gold layer."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from goldleaf.plans.loads import load_silver, open_warehouse, publish_gold, set_up
from goldleaf.plans.silver import SILVER_BUILDERS, SilverTables
from goldleaf.plans.stable_keys import CUSTOMER_KEYS, PRODUCT_KEYS, SETTLED, WAITING, fact_sales, member_sales, publish_with_stable_keys, settle_lines
from goldleaf.plans.views import define_gold_views
from goldleaf.sources.schemas import BRONZE
from goldleaf.sources.tables import read_table
from goldleaf.sources.warehouse import Warehouse

D = dt.date
CUTOFF = D(2023, 1, 1)


def test_views_show_what_publishing_stores(spark, data_dir, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_views_")
    raw = {t: read_table(spark, os.path.join(data_dir, "odd"), t) for t in BRONZE}
    load_silver(wh, bronze=raw)
    publish_gold(wh)
    names = ["dim_customers", "dim_products", "fact_sales"]
    published = {name: sorted(wh.table("gold", name).collect(), key=str) for name in names}
    define_gold_views(wh)
    define_gold_views(wh)
    reader = spark.newSession()
    for name in names:
        view = reader.table(f"t_views_gold.{name}")
        assert view.columns == wh.spark.table(f"t_views_gold.{name}").columns
        assert sorted(view.collect(), key=str) == published[name]
    # The views follow the silver tables, and a reset takes them away.
    load_silver(wh, bronze=raw | {"crm_sales_details": raw["crm_sales_details"].limit(0)})
    assert spark.newSession().table("t_views_gold.fact_sales").count() == 0
    set_up(wh, reset=True)
    assert not spark.catalog.listTables("t_views_gold")


def _rows(spark, **tables):
    return {t: spark.createDataFrame(tables.get(t, []), BRONZE[t]) for t in BRONZE}


def _sale(order, product, customer, day, amount=10.0):
    return (order, product, customer, day, day, day, amount, 1, amount)


# Made-up people: Erna stopped buying in 2021, Olga shares her number with a customer who stays, Nora never bought.
PEOPLE = [(1, " CU1 ", "Erna", "Altmann", "M", "F", D(2020, 1, 1)), (1, "CU1", "Erna", "Neumann", "M", "F", D(2021, 1, 1)),
          (2, "CU2", "Olga", "Ost", "S", "F", D(2020, 1, 1)), (3, "cu2", "Paul", "West", "S", "M", D(2020, 1, 1)),
          (4, "CU4", "Nora", "Nord", "S", "F", D(2020, 1, 1)), (None, "CU5", "Ida", "Ohne", "S", "F", None)]
SALES = [_sale("A", "P1", 1, 20210101), _sale("A", "P1", 1, 0), _sale("B", "P1", 2, 20221231), _sale("C", "P1", 3, 20230101), _sale("D", "P1", None, 20200101)]


def _texts(root):
    """Every text in every Parquet file below ``root``."""
    found = set()
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".parquet"):
                for column in pq.read_table(os.path.join(folder, name), partitioning=None).columns:
                    found |= {v for v in column.to_pylist() if isinstance(v, str)}
    return found


def test_versions_of_earlier_runs_are_named_and_kept(spark, scratch):
    first = Warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_old_")
    first.replace("bronze", "t", spark.range(2))
    old = first.location("bronze", "t")
    later = Warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_old_")
    later.replace("bronze", "t", spark.range(3))
    later.replace("bronze", "t", spark.range(4))
    assert later.remove_old_versions("bronze", "t") == [old]
    assert spark.read.parquet(old).count() == 2 and later.table("bronze", "t").count() == 4
    assert len([x for x in os.listdir(os.path.dirname(old)) if x.startswith("v")]) == 2


def test_members_keep_their_keys(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_keys_")

    def silver(people, products):
        raw = _rows(
            spark,
            crm_customer_info=[(i, f"CU{i}", "A", "B", "M", "F", D(2020, 1, 1)) for i in people],
            crm_product_info=[(i, f"AB-CD-{number}", "x", 1.0, "R", day, None) for i, number, day in products],
            crm_sales_details=[_sale("A", "P1", 5, 20240101), _sale("B", "p2 ", 5, 20240101), _sale("C", "P1", 3, 20240101), _sale("D", "P9", None, 0)],
        )
        return SilverTables.from_tables({t: build(raw[t]) for t, build in SILVER_BUILDERS.items()})

    publishes = [
        (None, silver([5, 7], [(2, "P1", D(2020, 1, 1)), (1, "P3", D(2021, 1, 1))])),
        (D(2026, 2, 1), silver([3, 4, 5], [(9, "P2", None), (2, "P1", D(2020, 1, 1))])),
        (D(2026, 3, 1), silver([7, 1], [(1, "P3", D(2021, 1, 1)), (9, "P2", None)])),
    ]
    facts = []
    for day, tables in [*publishes, publishes[-1]]:
        publish_with_stable_keys(wh, tables, day)
        facts.append({r.order_number: (r.customer_key, r.product_key) for r in fact_sales(wh).collect()})
    assert facts == [
        {"A": (1, 1), "B": (1, None), "C": (None, 1), "D": (None, None)},
        {"A": (1, 1), "B": (1, 3), "C": (3, 1), "D": (None, None)},
        *[{"A": (1, 1), "B": (1, 3), "C": (3, 1), "D": (None, None)}] * 2,
    ]
    feb, mar = D(2026, 2, 1), D(2026, 3, 1)
    assert {tuple(r) for r in member_sales(wh).collect()} == {
        ("customer", "5", 1, None, 2), ("customer", "7", 2, None, 0), ("customer", "3", 3, feb, 1), ("customer", "4", 4, feb, 0), ("customer", "1", 5, mar, 0),
        ("product", "P1", 1, None, 2), ("product", "P3", 2, None, 0), ("product", "P2", 3, feb, 1),
    }
    assert {r.customer_id: r.customer_key for r in wh.table("gold", "dim_customers").collect()} == {7: 2, 1: 5}


def test_order_lines_are_looked_up_once(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_once_")
    for table, member in ((CUSTOMER_KEYS, "5"), (PRODUCT_KEYS, "P1")):
        wh.replace("gold", table, spark.createDataFrame([(member, 1)], "entity_id string, surrogate_key bigint"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "order_number string, order_date date, shipping_date date, due_date date, price double, quantity int, sales_amount double, customer_id bigint, product_number string"
    rows = [(order, None, None, None, 1.0, 1, 1.0, customer, "p1 ") for order, customer in (("A", 5), ("B", 6), ("C", None))]
    settle_lines(wh, spark.createDataFrame(rows, schema).mapInArrow(counted, schema), "first")
    assert read.value == 3
    assert [(r.order_number, r.customer_key, r.product_key) for r in wh.table("gold", SETTLED).collect()] == [("A", 1, 1)]
    assert {(r.order_number, r.customer_key, r.product_key) for r in wh.table("gold", WAITING).collect()} == {("B", None, 1), ("C", None, 1)}


@pytest.mark.parametrize("foreign", [False, True])
def test_reset_drops_layers_that_no_one_else_uses(spark, scratch, foreign):
    prefix = f"t_layers_{int(foreign)}_"
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix=prefix)
    spark.sql(f"COMMENT ON DATABASE {prefix}gold IS 'first'")
    if foreign:
        spark.range(3).write.saveAsTable(f"{prefix}gold.theirs")
    set_up(wh, reset=True)
    assert (spark.catalog.getDatabase(f"{prefix}gold").description == "first") == foreign
    if foreign:
        assert spark.table(f"{prefix}gold.theirs").count() == 3
