"""The star schema as lasting views over the silver tables.

:func:`goldleaf.plans.loads.publish_gold` stores the star schema, which suits reports that read it often. The views here
store nothing: they are defined once in the catalog, every session can read them, and they always show the silver tables of
the moment. Both go by the same names, and defining one replaces the other.

Surrogate keys are numbered without sorting everything in one task: rows are counted for each stretch of ids or month of
start dates, and each stretch is numbered by itself from the sum of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.plans.history import extract_dates, raw_extract
from goldleaf.plans.loads import GOLD_OBJECTS, fresh_warehouse, load_silver
from goldleaf.plans.silver import SILVER_BUILDERS
from goldleaf.sources.warehouse import Warehouse

# Customer ids that are numbered together.
STRETCH = 1_000_000

DIM_CUSTOMERS = """
WITH profile AS (
  SELECT c.customer_id, c.customer_key AS customer_number, c.customer_firstname AS first_name, c.customer_lastname AS last_name,
         l.cntry AS country, c.customer_marital_status AS marital_status, d.bdate AS birthdate, c.customer_create_date AS create_date,
         CASE WHEN lower(c.customer_gender) = 'unknown' THEN coalesce(d.gen, 'Unknown') ELSE c.customer_gender END AS gender,
         floor(c.customer_id / {stretch}) AS stretch
  FROM {crm_customer_info} c
  LEFT JOIN {erp_cust_az12} d ON upper(rtrim(c.customer_key)) = upper(rtrim(d.cid))
  LEFT JOIN {erp_loc_a101} l ON upper(rtrim(c.customer_key)) = upper(rtrim(l.cid))),
sizes AS (
  SELECT stretch, sum(count(*)) OVER (ORDER BY stretch) - count(*) AS before FROM profile GROUP BY stretch)
SELECT p.customer_id, customer_number, first_name, last_name, country, marital_status, birthdate, create_date,
       s.before + row_number() OVER (PARTITION BY p.stretch ORDER BY p.customer_id, customer_number, first_name, last_name,
         country, marital_status, birthdate, create_date, gender) AS customer_key,
       gender
FROM profile p JOIN sizes s ON p.stretch = s.stretch
"""

DIM_PRODUCTS = """
WITH listed AS (
  SELECT p.product_id, p.product_key AS product_number, p.product_name, p.product_category_id AS category_id, c.cat AS category,
         c.subcat AS subcategory, c.maintenance, p.product_cost AS cost, p.product_line, p.product_start_date AS start_date,
         trunc(p.product_start_date, 'month') AS stretch
  FROM {crm_product_info} p
  LEFT JOIN {erp_px_cat_g1v2} c ON upper(rtrim(p.product_category_id)) = upper(rtrim(c.id))
  WHERE p.product_end_date IS NULL),
sizes AS (
  SELECT stretch, sum(count(*)) OVER (ORDER BY stretch NULLS FIRST) - count(*) AS before FROM listed GROUP BY stretch)
SELECT product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date,
       s.before + row_number() OVER (PARTITION BY l.stretch ORDER BY start_date NULLS FIRST, product_id, product_number,
         product_name, category_id, category, subcategory, maintenance, cost, product_line) AS product_key
FROM listed l JOIN sizes s ON l.stretch <=> s.stretch
"""

FACT_SALES = """
SELECT s.sales_order_num AS order_number, p.product_key, c.customer_key, s.sales_order_date AS order_date,
       s.sales_ship_date AS shipping_date, s.sales_due_date AS due_date, s.sales_price AS price, s.sales_quantity AS quantity,
       s.sales_sales AS sales_amount
FROM {crm_sales_details} s
LEFT JOIN {dim_customers} c ON s.sales_customer_id = c.customer_id
LEFT JOIN {dim_products} p ON upper(rtrim(s.sales_product_key)) = upper(rtrim(p.product_number))
"""


def define_gold_views(warehouse: Warehouse) -> None:
    """Define both dimensions and the fact as views over the silver tables, in place of any objects of their names."""
    names = {t: warehouse.qualified("silver", t) for t in SILVER_BUILDERS} | {t: warehouse.qualified("gold", t) for t in GOLD_OBJECTS}
    for view, query in zip(GOLD_OBJECTS, (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES), strict=True):
        if warehouse.exists("gold", view):
            warehouse.drop("gold", view)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {query.format(stretch=STRETCH, **names)}")


def lasting_gold_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Define the views over silver tables loaded from ``root``, then reload those from the latest extracts.

    Returns the rows that a new session reads from each view after the first load and after the second.
    """
    warehouse = fresh_warehouse(spark, "views")
    counts = []
    for day in [None, *extract_dates(spark, root)[-1:]]:
        load_silver(warehouse, bronze={t: raw_extract(spark, root, t, day) for t in SILVER_BUILDERS})
        if day is None:
            define_gold_views(warehouse)
        reader = spark.newSession()
        counts.append([reader.table(warehouse.qualified("gold", name)).count() for name in GOLD_OBJECTS])
    rows = list(zip(GOLD_OBJECTS, counts[0], counts[-1], strict=True))
    return spark.createDataFrame(rows, "name string, rows_before bigint, rows_after bigint")
