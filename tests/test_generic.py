"""Generic operators and helpers on small tables built here."""

import os

from pyspark.sql import functions as F

from goldleaf.operators.shaping import current_versions, project_rename
from goldleaf.plans.checks import check_domain, check_references
from goldleaf.plans.context import open_star
from goldleaf.plans.loads import open_warehouse
from goldleaf.plans.reports import sales_by_country_category, star_query
from goldleaf.sources.schemas import BRONZE
from goldleaf.sources.warehouse import publish_view
from helpers import rows_of


def test_project_rename_and_current_versions(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "2020-01-01")], "id int, v string, e string")
    out = current_versions(project_rename(df, {"v": "value", "id": "key", "e": "end"}), "end")
    assert out.columns == ["value", "key", "end"]
    assert [tuple(r) for r in out.collect()] == [("a", 1, None)]


def test_check_references_and_domain(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (3, "w")], "k int, v string")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    missing = sorted((r["v"] for r in check_references(fact, dim, fact["k"], dim["k"]).collect()))
    assert missing == ["y", "z"]
    codes = spark.createDataFrame([(" m",), ("X",), ("X",), (" ",), (None,), ("x ",)], "c string")
    got = sorted(tuple(r) for r in check_domain(codes, "c", ["M", "F"]).collect())
    assert got == [("X", 2), ("x ", 1)]


def test_star_query_generalizes_the_flagship(spark, data_dir):
    star = open_star(spark, f"{data_dir}/sf0.001")
    a = rows_of(sales_by_country_category(star))
    b = rows_of(star_query(star, ["country"], ["category"]))
    assert a == b
    yearly = star_query(star, product_by=["product_line"], period="year")
    assert yearly.columns == ["product_line", "order_year", "revenue", "units", "orders", "lines"]
    total = star.fact_sales().agg(F.count(F.lit(1))).first()[0]
    assert yearly.agg(F.sum("lines")).first()[0] == total


def test_recreate_tables_and_views(spark, scratch):
    wh = open_warehouse(spark, os.path.join(scratch, "wh"), catalog_prefix="t_recreate_")
    wh.recreate_tables("bronze", {t: BRONZE[t] for t in ["erp_loc_a101", "erp_px_cat_g1v2"]})
    assert wh.table("bronze", "erp_loc_a101").count() == 0
    assert spark.table("t_recreate_bronze.erp_px_cat_g1v2").columns == ["id", "cat", "subcat", "maintenance"]
    publish_view(spark.range(3), "t_three")
    assert spark.table("t_three").count() == 3
    spark.catalog.dropTempView("t_three")
