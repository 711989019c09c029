"""Removal of customers' personal data from every layer.

A customer's record versions leave the bronze layer together with the ERP rows that only belong to them. Order lines stay
with all their amounts, but lose the customer id. Silver and gold are built again from what is left. Then the older stored
versions of all tables go too, since they still hold the removed rows.

Other gold tables with a ``customer_id``, such as the customer history, lose the rows of erased customers. Feed lines that
were rejected on loading are kept as they are: they name no customer that could be looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import match_key, strip_prefix, strip_separator, trim_spaces
from goldleaf.functions.dates import as_timestamp, parse_int_date
from goldleaf.operators.joins import lookup
from goldleaf.plans.loads import GOLD_OBJECTS, filled_warehouse, load_silver, publish_gold
from goldleaf.sources.schemas import BRONZE
from goldleaf.sources.warehouse import Warehouse

CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES = "crm_customer_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details"
# Years without an order after which a customer's data is erased.
YEARS_KEPT = 3


def inactive_since(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids of customers with valid order dates in the raw order lines, all of them before ``cutoff``."""
    last = sales.groupBy(F.col("sales_customer_id").alias("gone_id")).agg(F.max(parse_int_date("sales_order_date")).alias("last"))
    return last.filter((F.col("last") < F.lit(cutoff)) & F.col("gone_id").isNotNull()).select("gone_id")


def erase_customers(warehouse: Warehouse, ids: DataFrame, as_of=None) -> DataFrame:
    """Erase the customers whose ids are in the column ``gone_id``; rows removed, anonymized and left per bronze table.

    ``ids`` may be computed from this warehouse's tables. Erasing the same customers again changes nothing.
    Raises an error if stored versions of earlier runs still hold the removed rows, after all else is done.
    """
    before = {t: warehouse.table("bronze", t) for t in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES)}
    gone = F.col("gone_id").isNotNull()
    marked = lookup(before[CUSTOMERS], ids, F.col("customer_id"), F.col("gone_id"))
    numbers = marked.groupBy(match_key(trim_spaces("customer_key")).alias("gone_number")).agg(F.every(gone).alias("all"))
    numbers = numbers.filter("all AND gone_number IS NOT NULL").select("gone_number")
    lines = lookup(before[SALES], ids, F.col("sales_customer_id"), F.col("gone_id"))
    after = {
        CUSTOMERS: marked.filter(~gone),
        DEMOGRAPHICS: lookup(before[DEMOGRAPHICS], numbers, match_key(strip_prefix("cid", "NAS")), F.col("gone_number")).filter("gone_number IS NULL"),
        LOCATIONS: lookup(before[LOCATIONS], numbers, match_key(strip_separator("cid", "-")), F.col("gone_number")).filter("gone_number IS NULL"),
        SALES: lines.withColumn("sales_customer_id", F.when(~gone, F.col("sales_customer_id"))),
    }
    others = [t for layer, t in warehouse.tables() if layer == "gold" and t not in GOLD_OBJECTS and "customer_id" in warehouse.table("gold", t).columns]
    for table in others:
        rows = warehouse.table("gold", table)
        warehouse.replace("gold", table, lookup(rows, ids, F.col("customer_id"), F.col("gone_id")).filter(~gone).select(rows.columns))
    summary = []
    for table, rows in after.items():
        had, named = before[table].count(), before[SALES].agg(F.count("sales_customer_id")).first()[0] if table == SALES else 0
        left = warehouse.replace("bronze", table, rows.select(*BRONZE[table].names))
        named -= warehouse.table("bronze", SALES).agg(F.count("sales_customer_id")).first()[0] if table == SALES else 0
        summary.append((table, had - left, named, left))
    load_silver(warehouse, as_of)
    publish_gold(warehouse)
    left = [folder for layer, table in warehouse.tables() for folder in warehouse.remove_old_versions(layer, table)]
    if left:
        raise RuntimeError(f"stored versions of earlier runs still hold erased customers; have the storage remove them: {left}")
    return warehouse.spark.createDataFrame(summary, "table_name string, rows_removed bigint, rows_anonymized bigint, rows_left bigint")


def erase_inactive_customers(warehouse: Warehouse, cutoff: dt.date | None = None, as_of=None) -> DataFrame:
    """Erase the customers without an order since ``cutoff``, by default ``YEARS_KEPT`` years before the reporting date."""
    day = as_timestamp(as_of).date()
    cutoff = cutoff or dt.date(day.year - YEARS_KEPT, day.month, min(day.day, 28))
    return erase_customers(warehouse, inactive_since(warehouse.table("bronze", SALES), cutoff), as_of)


def erase_inactive_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill a warehouse from ``root`` and erase its inactive customers; rows removed, anonymized and left per bronze table."""
    return erase_inactive_customers(filled_warehouse(spark, root, "erasure"))
