"""Publishing the star schema with surrogate keys that never change.

``publish_gold`` numbers the dimensions anew each time, so the whole fact has to be written again with them. Here a stored
register holds the key of every customer and product that was ever published. A new extract only adds keys for members that
the register lacks, and a member that is missing for a while keeps its key.

So order lines that have both keys are settled: they are never written again. Lines that still lack a key wait in a table of
their own, and only these are looked up when new members arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import match_key
from goldleaf.operators.joins import lookup
from goldleaf.operators.keys import surrogate_key
from goldleaf.plans.gold import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, current_products, customer_profile
from goldleaf.plans.history import extract_dates, open_extract
from goldleaf.plans.loads import fresh_warehouse
from goldleaf.plans.silver import SilverTables
from goldleaf.session import stored
from goldleaf.sources.warehouse import Warehouse

CUSTOMER_KEYS, PRODUCT_KEYS = "customer_keys", "product_keys"
# Order lines with both keys, and those that still lack one, with the ids to look it up by.
SETTLED, WAITING = "fact_settled", "fact_waiting"
# Fact columns and the silver columns that they copy.
LINE_COLUMNS = {
    "order_number": "sales_order_num",
    "order_date": "sales_order_date",
    "shipping_date": "sales_ship_date",
    "due_date": "sales_due_date",
    "price": "sales_price",
    "quantity": "sales_quantity",
    "sales_amount": "sales_sales",
}


def register_members(warehouse: Warehouse, table: str, members: DataFrame, order: Sequence[str], day: dt.date | None) -> None:
    """Give the next keys, in ``order``, to all ``members`` (one row for each ``entity_id``) that ``gold.table`` lacks."""
    last = 0
    if warehouse.exists("gold", table):
        known = warehouse.table("gold", table)
        last = known.agg(F.max("surrogate_key")).first()[0] or 0
        members = members.join(known.select("entity_id"), "entity_id", "left_anti")
    members = stored(members, "members")
    if warehouse.exists("gold", table) and members.isEmpty():
        return
    keyed = surrogate_key(members, order, "surrogate_key")
    keyed = keyed.select("entity_id", (F.col("surrogate_key") + last).alias("surrogate_key"), F.lit(day).cast("date").alias("first_extract"))
    # Named after the last key before it, a part that was already added is not added again.
    warehouse.extend("gold", table, keyed, f"after {last}")


def settle_lines(warehouse: Warehouse, lines: DataFrame, source: str) -> None:
    """Look up both keys of ``lines``; those that have both join the settled fact once per ``source``, the others wait."""
    # Customers are matched by number: as texts, their ids would take more room in a broadcast or an exchange.
    customers, products = (
        warehouse.table("gold", table).select(F.col("entity_id").cast(kind).alias(f"{name}_entity"), F.col("surrogate_key").alias(f"{name}_key"))
        for table, name, kind in ((CUSTOMER_KEYS, "customer", "bigint"), (PRODUCT_KEYS, "product", "string"))
    )
    found = lookup(lines, customers, F.col("customer_id"), F.col("customer_entity"))
    found = lookup(found, products, match_key("product_number"), F.col("product_entity"))
    # Two tables are written from these rows, but the lines are looked up, and moved for it, only once.
    found = stored(found.select(*FACT_COLUMNS, "customer_id", "product_number"), "lines")
    both = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
    warehouse.extend("gold", SETTLED, found.filter(both).select(*FACT_COLUMNS), source)
    warehouse.replace("gold", WAITING, found.filter(~both).select(*FACT_COLUMNS, "customer_id", "product_number"))


def fact_sales(warehouse: Warehouse) -> DataFrame:
    """The sales fact: every order line once, with its registered keys (NULL where a member is not known)."""
    return warehouse.table("gold", SETTLED).unionByName(warehouse.table("gold", WAITING).select(*FACT_COLUMNS))


def publish_with_stable_keys(warehouse: Warehouse, silver: SilverTables, day: dt.date | None = None) -> None:
    """Publish both dimensions with registered keys and bring the fact up to them.

    ``day`` is the day of the extract, None for the first tables. Order lines are taken in at the first publish. Publishing the
    same tables again changes nothing.
    """
    profile = customer_profile(silver.customers, silver.demographics, silver.locations)
    products = current_products(silver.products, silver.categories).withColumn("entity_id", match_key("product_number"))
    profile, products = stored(profile, "customers"), stored(products, "products")
    people = profile.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    register_members(warehouse, CUSTOMER_KEYS, people.withColumn("entity_id", F.col("customer_id").cast("string")), ["customer_id"], day)
    first = products.filter("entity_id IS NOT NULL").groupBy("entity_id").agg(F.min(F.struct("start_date", "product_id")).alias("first"))
    register_members(warehouse, PRODUCT_KEYS, first.select("entity_id", "first.*"), ["start_date", "product_id"], day)

    customer_keys, product_keys = (warehouse.table("gold", t).withColumnRenamed("entity_id", "member") for t in (CUSTOMER_KEYS, PRODUCT_KEYS))
    keyed = lookup(profile, customer_keys, F.col("customer_id").cast("string"), F.col("member"))
    warehouse.replace("gold", "dim_customers", keyed.withColumnRenamed("surrogate_key", "customer_key").select(*DIM_CUSTOMER_COLUMNS))
    keyed = lookup(products, product_keys, F.col("entity_id"), F.col("member"))
    warehouse.replace("gold", "dim_products", keyed.withColumnRenamed("surrogate_key", "product_key").select(*DIM_PRODUCT_COLUMNS))

    if warehouse.exists("gold", WAITING):
        lines = warehouse.table("gold", WAITING).drop("customer_key", "product_key")
        settle_lines(warehouse, lines, warehouse.location("gold", WAITING).rpartition("/")[2])
    else:
        ids = [F.col("sales_customer_id").alias("customer_id"), F.col("sales_product_key").alias("product_number")]
        settle_lines(warehouse, silver.sales.select(*[F.col(c).alias(name) for name, c in LINE_COLUMNS.items()], *ids), "first")


def member_sales(warehouse: Warehouse) -> DataFrame:
    """Every customer and product ever published, with its key, first extract and number of order lines."""
    fact, out = fact_sales(warehouse), None
    for name, table in (("customer", CUSTOMER_KEYS), ("product", PRODUCT_KEYS)):
        lines = fact.groupBy(F.col(f"{name}_key").alias("surrogate_key")).agg(F.count(F.lit(1)).alias("sales_lines"))
        rows = warehouse.table("gold", table).join(lines, "surrogate_key", "left").fillna(0, ["sales_lines"])
        part = rows.select(F.lit(name).alias("dimension"), "entity_id", "surrogate_key", "first_extract", "sales_lines")
        out = part if out is None else out.unionByName(part)
    return out


def publish_with_stable_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables in ``root`` and then each later extract; all members with their keys."""
    warehouse = fresh_warehouse(spark, "stable")
    for day in [None, *extract_dates(spark, root)]:
        publish_with_stable_keys(warehouse, open_extract(spark, root, day), day)
    return member_sales(warehouse)
