"""Properties of the silver and gold builders on generated raw rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldleaf.operators.keys import surrogate_key
from goldleaf.plans.gold import dim_products
from goldleaf.plans.silver import SilverTables, silver_customers, silver_products, silver_sales

AS_OF = dt.datetime(2026, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

dates = st.one_of(st.none(), st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2024, 12, 31)))
codes = st.sampled_from([None, "", " ", "M", "m ", "S", "F", "x", "R ", "T"])
keys = st.sampled_from(["AB-CD-P1", "ab-cd-p1 ", "AB-CD-P2", "XY-ZZ-P1", None])

customers = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["CU1", " CU2", "cu3 ", None]),
              st.sampled_from(["Ann", " Bo ", None]), st.sampled_from(["Lee", "Ng "]), codes, codes, dates),
    max_size=25,
)
products = st.lists(
    st.tuples(keys, st.sampled_from(["Tent", " Lamp"]), st.one_of(st.none(), st.floats(-5, 500, allow_nan=False)),
              codes, dates, dates),
    max_size=20,
)
sales = st.lists(
    st.tuples(st.sampled_from(["SO1", "SO2 ", None]), st.sampled_from(["P1", "p2 ", None]), st.integers(1, 6),
              st.sampled_from([20240229, 20230230, 0, None, 20210101]), st.integers(20200101, 20201231),
              st.integers(20200101, 20201231), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)),
              st.one_of(st.none(), st.integers(-2, 5)), st.one_of(st.none(), st.floats(-20, 20, allow_nan=False))),
    max_size=25,
)

CUSTOMER_SCHEMA = (
    "customer_id long, customer_key string, customer_firstname string, customer_lastname string, "
    "customer_marital_status string, customer_gender string, customer_create_date date"
)
PRODUCT_SCHEMA = (
    "product_id long, product_key string, product_name string, product_cost double, product_line string, "
    "product_start_date date, product_end_date date"
)
SALES_SCHEMA = (
    "sales_order_num string, sales_product_key string, sales_customer_id long, sales_order_date int, "
    "sales_ship_date int, sales_due_date int, sales_sales double, sales_quantity int, sales_price double"
)


@SETTINGS
@given(rows=customers)
def test_one_row_per_customer_id(spark, rows):
    out = silver_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), AS_OF).collect()
    ids = [r["customer_id"] for r in out]
    assert len(ids) == len(set(ids)) == len({r[0] for r in rows if r[0] is not None})


@SETTINGS
@given(rows=products)
def test_product_versions_chain_without_gaps(spark, rows):
    raw = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PRODUCT_SCHEMA)
    out = silver_products(raw, AS_OF).collect()
    assert len(out) == len(rows)
    by_key = {}
    for r, src in zip(sorted(out, key=lambda r: r["product_id"]), rows):
        k = None if src[0] is None else src[0].rstrip(" ").upper()
        by_key.setdefault(k, []).append(r)
    for versions in by_key.values():
        ordered = sorted(versions, key=lambda r: ((r["product_start_date"] is not None, r["product_start_date"]), r["product_id"]))
        assert ordered[-1]["product_end_date"] is None
        for a, b in zip(ordered, ordered[1:]):
            if a["product_start_date"] is not None and b["product_start_date"] is not None and a["product_start_date"] != b["product_start_date"]:
                assert a["product_end_date"] == b["product_start_date"] - dt.timedelta(days=1)


@SETTINGS
@given(rows=sales)
def test_sales_keep_rows_and_do_not_depend_on_partitioning(spark, rows):
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    one = sorted(map(tuple, silver_sales(raw, AS_OF).collect()), key=str)
    many = sorted(map(tuple, silver_sales(raw.repartition(7), AS_OF).collect()), key=str)
    assert len(one) == len(rows) and one == many


@SETTINGS
@given(rows=products)
def test_product_keys_are_one_to_n(spark, rows):
    raw = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PRODUCT_SCHEMA)
    cats = spark.createDataFrame([("AB_CD", "Camping", "Tents", "No")], "id string, cat string, subcat string, maintenance string")
    silver = SilverTables.from_tables({
        "crm_product_info": silver_products(raw, AS_OF), "erp_px_cat_g1v2": cats,
        "crm_customer_info": None, "crm_sales_details": None, "erp_cust_az12": None, "erp_loc_a101": None,
    })
    keys = sorted(r["product_key"] for r in dim_products(silver).collect())
    assert keys == list(range(1, len(keys) + 1))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=60))
def test_surrogate_keys_same_under_repartitioning(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    a = {r["i"]: r["k"] for r in surrogate_key(df, ["v"], "k", single_task_rows=5, rows_per_bucket=7).collect()}
    b = {r["i"]: r["k"] for r in surrogate_key(df.repartition(5), ["v"], "k", single_task_rows=5, rows_per_bucket=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(values) + 1))
    assert df.filter(F.col("v").isNull()).count() == sum(1 for k in a.values() if k <= values.count(None))
