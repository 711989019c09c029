"""The daily run over delivered sales files gives what a full rebuild from old and new lines gives."""

import os

import pytest
from helpers import rows_of, same_rows
from pyspark.sql import functions as F

from goldleaf.plans import sales_files
from goldleaf.plans.gold import Star
from goldleaf.plans.loads import load_silver, open_warehouse, publish_gold
from goldleaf.plans.reports import monthly_revenue
from goldleaf.plans.silver import SILVER_BUILDERS, SilverTables
from goldleaf.sources.feeds import first_deliveries, good_sales_lines
from goldleaf.sources.schemas import BRONZE
from goldleaf.sources.tables import read_table


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/odd"


def _warehouse(spark, root, scratch, prefix):
    warehouse = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix=prefix)
    for table in BRONZE:
        warehouse.replace("bronze", table, read_table(spark, root, table))
    load_silver(warehouse)
    publish_gold(warehouse)
    return warehouse


def test_daily_runs_with_a_stop_equal_a_full_rebuild(spark, root, scratch):
    lines = read_table(spark, root, "sales_feed_lines")
    delivered = good_sales_lines(first_deliveries(lines).dropDuplicates(["file_name", "line_no"]))
    raw = {t: read_table(spark, root, t) for t in BRONZE}
    raw["crm_sales_details"] = raw["crm_sales_details"].unionByName(delivered.select(*BRONZE["crm_sales_details"].names))
    rebuilt = Star(SilverTables.from_tables({t: build(raw[t]) for t, build in SILVER_BUILDERS.items()}))
    expected = rows_of(monthly_revenue(rebuilt))

    warehouse = _warehouse(spark, root, scratch, "t_daily_")
    first_file = lines.agg(F.min("file_name")).first()[0]
    sales_files.apply_sales_files(warehouse, lines.filter(F.col("file_name") == first_file))
    # This run stops after bronze; another session finishes it.
    sales_files.ingest_sales_files(warehouse, lines)
    again = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_daily_")
    for _ in range(2):
        sales_files.apply_sales_files(again, lines)
        stored = again.table("gold", "monthly_revenue")
        assert same_rows(rows_of(stored.drop("new_lines")), expected)
    new = again.parts("gold", "fact_sales").values()
    assert stored.agg(F.sum("new_lines")).first()[0] == sum(p.filter("order_date IS NOT NULL").count() for p in new) > 0
    # The catalog shows old and new lines without the columns that only delivered lines have.
    table = spark.table("t_daily_bronze.crm_sales_details")
    assert table.columns == BRONZE["crm_sales_details"].names
    assert table.count() == raw["crm_sales_details"].count()
    assert same_rows(rows_of(sales_files.delivered_sales(again)), rows_of(delivered.drop("received_at")))
    # A full reload folds the parts in and keeps every line.
    load_silver(again)
    publish_gold(again)
    sales_files.apply_sales_files(again, lines)
    sales_files.update_monthly_revenue(again, rebuild=True)
    assert same_rows(rows_of(again.table("gold", "monthly_revenue").drop("new_lines")), expected)


def test_reload_after_a_stopped_run_counts_its_lines_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lines = read_table(spark, root, "sales_feed_lines")
    warehouse = _warehouse(spark, root, scratch, "t_reload_")
    sales_files.ingest_sales_files(warehouse, lines)
    load_silver(warehouse)
    sales_files.apply_sales_files(warehouse, lines)
    bronze, silver = (warehouse.table(layer, "crm_sales_details").count() for layer in ("bronze", "silver"))
    assert silver == bronze > read_table(spark, root, "crm_sales_details").count()


def _revenue(warehouse):
    return rows_of(warehouse.table("gold", "monthly_revenue"))


def _lines(warehouse):
    layers = {"bronze": "crm_sales_details", "silver": "crm_sales_details", "gold": "fact_sales"}
    return {layer: rows_of(warehouse.table(layer, t).drop("dwh_create_date")) for layer, t in layers.items()}


def test_withdrawn_file_leaves_no_trace(spark, root, scratch, monkeypatch):
    lines = read_table(spark, root, "sales_feed_lines")
    files = [r[0] for r in lines.filter("file_name IS NOT NULL").groupBy("file_name").count().orderBy("file_name").select("file_name").collect()]
    name = files[-1]
    without = _warehouse(spark, root, os.path.join(scratch, "without"), "t_without_")
    sales_files.apply_sales_files(without, lines.filter(F.col("file_name") != name))
    expected, revenue = _lines(without), _revenue(without)

    path = os.path.join(scratch, "with")
    warehouse = _warehouse(spark, root, path, "t_with_")
    sales_files.withdraw_sales_file(warehouse, name)
    sales_files.apply_sales_files(warehouse, lines)
    everything, full_revenue = _lines(warehouse), _revenue(warehouse)
    assert len(everything["gold"]) > len(expected["gold"])
    sales_files.withdraw_sales_file(warehouse, "never delivered")
    assert same_rows(_revenue(warehouse), full_revenue)

    # The withdrawal stops before gold, and the next daily run finishes it without loading the old delivery again.
    with monkeypatch.context() as patch:
        patch.setattr(sales_files, "update_monthly_revenue", lambda *args, **kw: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sales_files.withdraw_sales_file(warehouse, name)
    again = open_warehouse(spark, os.path.join(path, "wh"), catalog_prefix="t_with_")
    for _ in range(2):
        sales_files.apply_sales_files(again, lines)
        assert all(same_rows(rows, expected[layer]) for layer, rows in _lines(again).items())
        assert same_rows(_revenue(again), revenue)
        sales_files.withdraw_sales_file(again, name)
    left = sales_files.withdrawals(again).agg(F.sum("lines")).first()[0]
    assert left == sum(r[3] is not None for r in everything["gold"]) - sum(r[3] is not None for r in expected["gold"])

    # A delivery after the withdrawal counts as a new file.
    later = lines.filter(F.col("file_name") == name).withColumn("received_at", F.lit("2999-01-01").cast("timestamp_ntz"))
    sales_files.apply_sales_files(again, lines.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).unionByName(later))
    assert all(same_rows(rows, everything[layer]) for layer, rows in _lines(again).items())
    assert same_rows(_revenue(again), full_revenue)

    # After full reloads the lines are no longer apart in silver and gold, but can still be withdrawn.
    load_silver(again)
    publish_gold(again)
    sales_files.withdraw_sales_file(again, name)
    assert all(same_rows(rows, expected[layer]) for layer, rows in _lines(again).items())
    assert same_rows([r[:5] for r in _revenue(again)], [r[:5] for r in revenue])
