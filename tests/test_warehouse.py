"""Versioned tables, layer loads, incremental merges and streaming ingestion on small made-up data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from goldleaf.plans.incremental import merge_customer_batch, merge_product_batch, merge_product_versions
from goldleaf.plans.loads import (
    LoadFailed,
    load_bronze,
    load_deliveries,
    load_log,
    load_silver,
    open_warehouse,
    publish_gold,
    rejected_lines,
    set_up,
)
from goldleaf.plans.silver import silver_customers, silver_products
from goldleaf.session import stored
from goldleaf.sources.schemas import BRONZE, SILVER
from goldleaf.sources.tables import RawTables
from goldleaf.streaming.sales_feed import start_sales_stream, streamed_sales, take_batch

D = dt.date
AS_OF = dt.datetime(2026, 1, 1)


def test_replace_keeps_old_version_when_write_fails(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_replace_")
    assert wh.replace("silver", "t", spark.range(3)) == 3
    failing = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("id"))
    with pytest.raises(Exception):
        wh.replace("silver", "t", failing)
    assert sorted(r.id for r in wh.table("silver", "t").collect()) == [0, 1, 2]
    assert wh.replace("silver", "t", spark.range(4)) == 4
    assert wh.replace("silver", "t", spark.range(4)) == 4
    assert wh.table("silver", "t").count() == 4
    assert spark.table("t_replace_silver.t").count() == 4
    # A new handle on the same folder finds the committed version.
    again = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_replace2_")
    assert again.table("silver", "t").count() == 4


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)
    return folder


# Made-up extracts: a handful of rows per feed, with padding, repeats and odd codes.
FEEDS = {
    "crm_customer_info": (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        "1,CU1 , Ann,Lee ,m,F,2020-01-01\n1,CU1,Ann,Lee,S,F,2021-01-01\n2,cu2,Bo,Li,x,,2020-05-05\n"
        ",CU9,No,Id,M,M,2020-01-01\n"
    ),
    "crm_product_info": (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "10,AB-CD-P1,Tent ,100,R ,2020-01-01,\n11,AB-CD-P1,Tent,120,R ,2021-01-01,2019-01-01\n"
        "12,XY-ZZ-P2,Lamp,,m,2020-06-01,\n"
    ),
    "crm_sales_details": (
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
        "SO1,P1,1,20210105,20210110,20210115,240,2,120\nSO1 ,p2,1,20210105,0,20210115,,1,30\n"
        "SO2,P9,7,20230230,20210110,20210115,50,2,-10\nSO2,P1,2,20210301,20210302,20210303,10,1,\n"
    ),
    "erp_cust_az12": "CID,BDATE,GEN\nNASCU1,1980-05-01,Female\nCU2,2999-01-01, m\nCU2,1970-01-01,\n",
    "erp_loc_a101": "CID,CNTRY\nCU-1,USA\ncu-2 , de\n",
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE\nAB_CD,Camping,Tents,Yes",
}


def _feeds(scratch):
    return {t: _write(os.path.join(scratch, "feeds", t), f"{t}.csv", text) for t, text in FEEDS.items()}


def test_layer_loads_end_to_end(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_layers_")
    feeds = _feeds(scratch)
    log = {r["table_name"]: r for r in load_bronze(wh, feeds).collect()}
    assert log["crm_sales_details"]["rows"] == 4 and log[None]["rows"] == 17
    silver = {r["table_name"]: r["rows"] for r in load_silver(wh, AS_OF).collect()}
    assert silver["crm_customer_info"] == 2
    counts = {r["name"]: r["rows"] for r in publish_gold(wh).collect()}
    assert counts == {"dim_customers": 3, "dim_products": 2, "fact_sales": 5}
    fact = wh.table("gold", "fact_sales")
    dims = wh.table("gold", "dim_customers")
    # Customer 2 has two ERP rows, so each of its lines appears once per dimension row.
    keys = {r["customer_key"] for r in dims.filter("customer_id = 2").collect()}
    assert {r["customer_key"] for r in fact.filter("order_number = 'SO2' AND product_key IS NOT NULL").collect()} == keys
    assert fact.join(dims, "customer_key", "left_anti").filter("customer_key IS NOT NULL").count() == 0
    assert spark.table("t_layers_gold.fact_sales").count() == 5
    # Rerunning the loads replaces every table: nothing doubles.
    load_bronze(wh, feeds)
    load_silver(wh, AS_OF)
    assert {r["name"]: r["rows"] for r in publish_gold(wh).collect()} == counts
    assert load_log(wh).filter(F.col("table_name").isNull()).count() == 6


def test_failed_feed_is_logged_later_feeds_skipped_old_rows_kept(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_fail_")
    feeds = _feeds(scratch)
    load_bronze(wh, feeds, run_id="first")
    broken = dict(feeds, crm_sales_details=os.path.join(scratch, "nowhere"))
    with pytest.raises(LoadFailed):
        load_bronze(wh, broken, run_id="second")
    rows = {r["table_name"]: r for r in load_log(wh).filter("run_id = 'second'").collect()}
    assert rows["crm_product_info"]["status"] == "success"
    assert rows["crm_sales_details"]["status"] == "failed"
    assert rows["crm_sales_details"]["error_class"] and rows["crm_sales_details"]["error_message"]
    assert rows["erp_cust_az12"]["status"] == "skipped" and rows["erp_cust_az12"]["error_class"] is None
    assert wh.table("bronze", "crm_sales_details").count() == 4


def test_feed_over_its_error_budget_keeps_the_old_rows(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_budget_")
    header, good = "ID,CAT,SUBCAT,MAINTENANCE\n", "AB_CD,Camping,Tents,Yes\n"

    def feed(name, bad):
        return {"erp_px_cat_g1v2": _write(os.path.join(scratch, name), "f.csv", header + good + "one;field\n" * bad)}

    load_bronze(wh, feed("within", 10), run_id="within")
    assert wh.table("bronze", "erp_px_cat_g1v2").count() == 1
    with pytest.raises(LoadFailed):
        load_bronze(wh, {"erp_px_cat_g1v2": _write(os.path.join(scratch, "over"), "f.csv", header + "one;field\n" * 11)}, run_id="over")
    assert wh.table("bronze", "erp_px_cat_g1v2").count() == 1
    failed = load_log(wh).filter("run_id = 'over' AND table_name IS NOT NULL").first()
    assert (failed.status, failed.error_class) == ("failed", "TooManyErrors")
    kept = rejected_lines(wh).groupBy("run_id", "line").count().collect()
    assert {(r.run_id, r.line, r["count"]) for r in kept} == {("within", "one;field", 10), ("over", "one;field", 11)}


def test_delivered_files_replace_order_lines_within_the_budget(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_deliveries_")
    good = "SO1,P1,1,20251201,20251202,20251203,10,1,10"
    t0 = dt.datetime(2026, 1, 2, 1, 0)
    # Made-up deliveries: one good, one with too many bad lines, the first again with a repeated line, one with a header only.
    files = [("a", 0, [good, good, "bad"]), ("b", 1, [good, "bad", "bad", "bad"]), ("a", 2, [good, "bad", "bad"]), ("c", 3, [])]
    rows = [(n, t0 + dt.timedelta(hours=h), i + 1, text) for n, h, body in files for i, text in enumerate(["header", *body])]
    rows.append(rows[1])
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int, line string")
    got = [(r.file_name, r.good_lines, r.rejected_lines, r.status, r.table_rows) for r in load_deliveries(wh, lines, max_errors=2).collect()]
    assert got == [("a", 2, 1, "success", 2), ("b", 1, 3, "failed", 2), ("a", 1, 2, "success", 1), ("c", 0, 0, "success", 0)]
    assert rejected_lines(wh).count() == 6
    failed = load_log(wh).filter("status = 'failed' AND table_name IS NOT NULL").collect()
    assert [r.error_class for r in failed] == ["TooManyErrors"]


def test_partitioned_table_stays_a_view_when_the_warehouse_is_opened_again(spark, scratch):
    root = os.path.join(scratch, "wh")
    wh = open_warehouse(spark, root, catalog_prefix="t_parts_")
    wh.replace("gold", "t", spark.range(4).withColumn("half", F.col("id") % 2), partition_by=["half"])
    open_warehouse(spark, root, catalog_prefix="t_parts_")
    assert spark.table("t_parts_gold.t").groupBy("half").count().count() == 2


def test_reset_drops_only_the_tables_of_the_warehouse(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_reset_")
    feeds = _feeds(scratch)
    load_bronze(wh, feeds)
    spark.sql("CREATE VIEW t_reset_gold.notes AS SELECT 1 AS n")
    set_up(wh)
    assert spark.table("t_reset_bronze.crm_sales_details").count() == 4
    assert spark.table("t_reset_silver.crm_sales_details").count() == 0
    load_silver(wh, AS_OF)
    counts = {tuple(r) for r in publish_gold(wh).collect()}
    set_up(wh, reset=True)
    assert [t.name for t in spark.catalog.listTables("t_reset_gold") if not t.isTemporary] == ["notes"]
    # Another session finds the same state, and the next load fills it as the first did.
    again = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_reset_")
    assert not again.exists("gold", "fact_sales") and again.table("bronze", "crm_sales_details").count() == 0
    load_bronze(again, feeds)
    load_silver(again, AS_OF)
    assert {tuple(r) for r in publish_gold(again).collect()} == counts


def _customers(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id long, customer_key string, customer_firstname string, customer_lastname string, "
        "customer_marital_status string, customer_gender string, customer_create_date date",
    )


def test_customer_upsert_is_order_free_and_idempotent(spark):
    a = _customers(spark, [(1, "CU1", "A", "L", "M", "F", D(2020, 1, 1)), (2, "CU2", "B", "L", "S", "M", None)])
    b = _customers(spark, [(1, "CU1", "A2", "L", "S", "F", D(2021, 1, 1)), (2, "CU2", "B2", "L", "S", "M", D(2019, 1, 1)),
                           (None, "X", "X", "X", "M", "M", D(2022, 1, 1))])
    c = _customers(spark, [(1, "CU1", "A0", "L", "S", "F", D(2019, 6, 1)), (3, "CU3", "C", "L", None, None, None)])
    expected = sorted(tuple(r) for r in silver_customers(a.unionByName(b).unionByName(c), AS_OF).collect())
    for order in ([a, b, c], [c, b, a, b], [b, a, c, c]):
        target = None
        for batch in order:
            target = merge_customer_batch(target, batch, AS_OF)
        assert sorted(tuple(r) for r in target.collect()) == expected


def _products(spark, rows):
    return spark.createDataFrame(
        rows,
        "product_id long, product_key string, product_name string, product_cost double, product_line string, "
        "product_start_date date, product_end_date date",
    )


def test_product_versions_merge_matches_full_rebuild(spark):
    rows = [
        (1, "AB-CD-P1", "T", 1.0, "R", D(2020, 1, 1), None),
        (2, "AB-CD-P1 ", "T", 2.0, "R", D(2021, 1, 1), None),
        (3, "ab-cd-p1", "T", 3.0, "R", D(2022, 1, 1), D(2000, 1, 1)),
        (4, "XY-ZZ-P2", "L", None, "m", D(2020, 1, 1), None),
        (5, None, "N", 1.0, None, D(2020, 1, 1), None),
        (6, None, "N", 1.0, None, D(2021, 1, 1), None),
    ]
    expected = sorted(tuple(r) for r in silver_products(_products(spark, rows), AS_OF).drop("dwh_create_date").collect())
    history = None
    for part in ([rows[2], rows[4]], [rows[0], rows[3]], [rows[1], rows[5]], [rows[0], rows[3]]):
        history = stored(merge_product_batch(history, _products(spark, part), AS_OF), "history")
    got = sorted(tuple(r) for r in history.drop("dwh_create_date", "version_key").collect())
    assert got == expected


def test_product_moved_to_another_key_reopens_the_old_one(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_moved_")
    old = [(1, "AB-CD-P1", "T", 1.0, "R", D(2020, 1, 1), None), (2, "AB-CD-P1", "T", 2.0, "R", D(2021, 1, 1), None)]
    moved = (2, "XY-ZZ-P1", "T", 2.0, "R", D(2021, 1, 1), None)
    wh.replace("bronze", "crm_product_info", _products(spark, old))
    load_silver(wh, AS_OF, tables=["crm_product_info"])
    for _ in range(2):
        assert merge_product_versions(wh, _products(spark, [moved]), AS_OF) == 2
        got = sorted((r.product_id, r.product_category_id, r.product_end_date) for r in wh.table("silver", "crm_product_info").collect())
        assert got == [(1, "AB_CD", None), (2, "XY_ZZ", None)]
    assert wh.table("silver", "crm_product_info").schema.names == SILVER["crm_product_info"].names


def _delivery(spark, folder, name, received, lines):
    rows = [(name, received, i + 1, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int, line string").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def test_streaming_ingest_once_per_file_with_restart(spark, scratch):
    head = "h1,h2,h3,h4,h5,h6,h7,h8,h9"
    src, checkpoint, root = (os.path.join(scratch, x) for x in ("src", "checkpoint", "wh"))
    t0 = dt.datetime(2026, 1, 2, 1, 0)

    def run():
        # Opened anew each time, as after a restart.
        wh = open_warehouse(spark, root, catalog_prefix="t_stream_")
        start_sales_stream(wh, src, checkpoint, files_per_batch=1).awaitTermination()
        return wh

    # Made-up delivered files; f1 is delivered twice with different content.
    _delivery(spark, src, "f1.csv", t0, [head, "SO1,P1,1,20251201,20251202,20251203,10,1,10\r", "bad,line"])
    run()
    _delivery(spark, src, "f2.csv", t0 + dt.timedelta(hours=1), [head, "SO2,P1,1,20251130,20251202,20251203,,2,5"])
    _delivery(spark, src, "f1.csv", t0 + dt.timedelta(hours=2), [head, "SO9,P9,9,20251201,20251202,20251203,10,1,10"])
    run()
    # The rest of the first delivery, in a file and a batch of its own.
    late = [(t0, "f1.csv", 4, "SO3,P1,1,20251201,20251202,20251203,7,1,7")]
    spark.createDataFrame(late, "received_at timestamp_ntz, file_name string, line_no int, line string").write.mode("append").parquet(src)
    wh = run()
    got = sorted((r["file_name"], r["line_no"], r["sales_order_num"], r["sales_sales"]) for r in streamed_sales(wh).collect())
    assert got == [("f1.csv", 2, "SO1", 10.0), ("f1.csv", 4, "SO3", 7.0), ("f2.csv", 2, "SO2", 10.0)]
    assert wh.table("silver", "crm_sales_details").count() == wh.table("bronze", "crm_sales_details").count() == 3
    bad = wh.table("bronze", "rejected_sales_lines").collect()
    assert [(r["file_name"], r["reason"]) for r in bad] == [("f1.csv", "field_count")]
    daily = sorted(tuple(r) for r in wh.table("gold", "daily_revenue").collect())
    assert daily == [(D(2025, 11, 30), 1, 2, 10.0), (D(2025, 12, 1), 2, 2, 17.0)]


def test_stream_batch_stopped_half_way_is_finished_once(spark, scratch, monkeypatch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_half_")
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        wh.recreate_tables(layer, {"crm_sales_details": schemas["crm_sales_details"]})
    # A made-up delivery.
    rows = [("f", dt.datetime(2026, 1, 2), n, "SO1,P1,1,20251201,20251202,20251203,10,1,10") for n in range(1, 4)]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int, line string")
    extend = wh.extend

    def stopped(layer, *rest):
        if layer == "silver":
            raise RuntimeError("stopped")
        extend(layer, *rest)

    monkeypatch.setattr(wh, "extend", stopped)
    with pytest.raises(RuntimeError):
        take_batch(wh, lines, "b0")
    monkeypatch.undo()
    for _ in range(2):
        take_batch(wh, lines, "b0")
    assert streamed_sales(wh).count() == wh.table("bronze", "crm_sales_details").count() == 2
    assert [tuple(r) for r in wh.table("gold", "daily_revenue").collect()] == [(D(2025, 12, 1), 2, 2, 20.0)]


def test_raw_tables_read_with_fixed_schema(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.001")
    assert dict(raw.crm_sales_details.dtypes)["sales_customer_id"] == "bigint"
    assert dict(raw.erp_px_cat_g1v2.dtypes)["id"] == "string"
