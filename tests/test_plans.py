"""Physical plans: the shapes the jobs rely on to scale."""

import pytest

from goldleaf.operators.keys import surrogate_key
from goldleaf.plans import reports
from goldleaf.plans.context import open_raw, open_silver, open_star
from goldleaf.plans.silver import silver_categories, silver_demographics, silver_locations, silver_sales


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_single_table_silver_steps_do_not_shuffle(spark, root):
    raw = open_raw(spark, root)
    for build, table in [
        (silver_sales, "crm_sales_details"),
        (silver_demographics, "erp_cust_az12"),
        (silver_locations, "erp_loc_a101"),
        (silver_categories, "erp_px_cat_g1v2"),
    ]:
        plan = plan_of(build(raw.table(table), None))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_customer_version_limits_before_the_shuffle(spark, root):
    plan = plan_of(open_silver(spark, root).customers)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_lines_are_not_shuffled_for_small_dimensions(spark, root):
    df = reports.sales_by_country_category(open_star(spark, root))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_reports_read_only_needed_columns(spark, root):
    df = reports.monthly_revenue(open_star(spark, root))
    text = df._jdf.queryExecution().executedPlan().toString()
    sales_scan = [line for line in text.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert sales_scan
    for line in sales_scan:
        assert "sales_ship_date" not in line and "sales_due_date" not in line


def test_bucketed_numbering_has_no_single_partition_exchange(spark):
    df = spark.range(0, 5000).selectExpr("id % 97 AS a", "id AS b")
    keyed = surrogate_key(df, ["a", "b"], "k", single_task_rows=100, rows_per_bucket=500)
    plan = plan_of(keyed)
    assert "SinglePartition" not in plan
    assert keyed.agg({"k": "max"}).first()[0] == 5000


def test_date_filter_prunes_month_partitions(spark, root, scratch):
    from goldleaf.plans.loads import materialize_fact_by_month, open_warehouse

    wh = open_warehouse(spark, f"{scratch}/wh", catalog_prefix="t_months_")
    name = materialize_fact_by_month(wh, open_star(spark, root).fact_sales())
    df = spark.table(name).filter("order_month = DATE'2021-03-01'")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(order_month" in plan
