"""Incremental maintenance of silver tables from batches of extracts.

* :func:`upsert_customers` merges a batch of customer records so each id
  keeps its newest version. Applying a batch twice changes nothing, and
  batches may arrive in any order: the result only depends on which rows
  were seen.
* :func:`merge_product_versions` inserts new product versions and re-derives
  validity ranges, but only for the version keys the batch touches; the
  rest of the history is carried over unchanged.

Both write the merged table as a new warehouse version, so a failed merge
leaves the previous table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import match_key
from goldleaf.operators.joins import fits_broadcast
from goldleaf.operators.versions import close_versions
from goldleaf.plans.silver import silver_customers, silver_products
from goldleaf.session import stored
from goldleaf.sources.warehouse import Warehouse

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_key",
    "customer_firstname",
    "customer_lastname",
    "customer_marital_status",
    "customer_gender",
    "customer_create_date",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_key",
    "product_category_id",
    "product_name",
    "product_cost",
    "product_line",
    "product_start_date",
    "product_end_date",
]
VERSION_KEY = "version_key"


def merge_customer_batch(target: DataFrame | None, batch: DataFrame, as_of=None) -> DataFrame:
    """The customer table after merging one raw batch.

    The batch is cleaned and cut to its newest row per id first. A batch row
    replaces the target row when its create date is later, or when the
    target's date is NULL and the batch's is not; new ids are inserted.
    """
    incoming = silver_customers(batch, as_of)
    if target is None:
        return incoming
    # Only target rows whose id is in the batch take part in the merge; with
    # the batch's ids broadcast (when small), the rest of the table is
    # carried over without moving.
    ids = _small_side(incoming.select(F.col("customer_id").alias("__id")).distinct())
    affected = target.join(ids, target["customer_id"] == ids["__id"], "left_semi")
    untouched = target.join(ids, target["customer_id"] == ids["__id"], "left_anti")
    t = affected.alias("t")
    b = incoming.alias("b")
    joined = t.join(b, F.col("t.customer_id") == F.col("b.customer_id"), "full")
    b_date, t_date = F.col("b.customer_create_date"), F.col("t.customer_create_date")
    take_batch = F.col("t.customer_id").isNull() | (
        F.col("b.customer_id").isNotNull()
        & ((b_date > t_date) | (t_date.isNull() & b_date.isNotNull()))
    )
    cols = incoming.columns
    merged = joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )
    return merged.unionByName(untouched.select(*cols))


def _small_side(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when its measured size allows it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def upsert_customers(warehouse: Warehouse, batch: DataFrame, as_of=None) -> int:
    """Merge ``batch`` into ``silver.crm_customer_info``; returns the table's rows."""
    target = warehouse.table("silver", "crm_customer_info") if warehouse.exists("silver", "crm_customer_info") else None
    return warehouse.replace("silver", "crm_customer_info", merge_customer_batch(target, batch, as_of))


def merge_product_batch(history: DataFrame | None, batch: DataFrame, as_of=None) -> DataFrame:
    """The product history after adding one raw batch of versions.

    Rows are identified by product_id, so re-applying a batch replaces its
    rows with identical ones. End dates are recomputed only for version keys
    present in the batch (next start minus one day, NULL for the latest) and
    for those that its products had before, so that a product moved to another
    key leaves no closed version as the last of the old one.
    """
    batch = batch.dropDuplicates(["product_id"])
    cleaned = silver_products(batch, as_of).drop("product_end_date")
    keyed = cleaned.join(
        batch.select("product_id", match_key("product_key").alias(VERSION_KEY)), "product_id"
    )
    if history is None:
        touched_history = keyed.filter(F.lit(False))
        untouched = None
    else:
        ids = _small_side(keyed.select("product_id"))
        before = history.join(ids, "product_id", "left_semi").select(VERSION_KEY)
        touched = _small_side(keyed.select(VERSION_KEY).union(before).distinct().toDF("__touched"))
        same_key = F.col(VERSION_KEY).eqNullSafe(F.col("__touched"))
        base = history.join(ids, "product_id", "left_anti")
        touched_history = base.join(touched, same_key, "left_semi")
        untouched = base.join(touched, same_key, "left_anti")
        touched_history = touched_history.drop("product_end_date")
    affected = keyed.unionByName(touched_history.select(*keyed.columns))
    reclosed = close_versions(
        affected.withColumn("product_end_date", F.lit(None).cast("date")),
        F.col(VERSION_KEY),
        "product_start_date",
        "product_end_date",
        tie_breakers=["product_id"],
    )
    ordered = reclosed.select(*PRODUCT_COLUMNS, "dwh_create_date", VERSION_KEY)
    if untouched is None:
        return ordered
    return ordered.unionByName(untouched.select(*ordered.columns))


def merge_product_versions(warehouse: Warehouse, batch: DataFrame, as_of=None) -> int:
    """Merge ``batch`` into ``silver.crm_product_info``; returns the table's rows.

    The silver table holds the product number and category, not the raw key
    that versions share. These keys are kept beside it, or taken from bronze
    the first time. They are written last: a merge that stopped in between can
    be repeated and still knows the keys that products had before.
    """
    table, keys = "crm_product_info", "crm_product_keys"
    history = None
    if warehouse.exists("silver", table):
        if warehouse.exists("silver", keys):
            known = warehouse.table("silver", keys)
        else:
            known = warehouse.table("bronze", table).select("product_id", match_key("product_key").alias(VERSION_KEY)).distinct()
        history = warehouse.table("silver", table).join(known, "product_id", "left")
    merged = stored(merge_product_batch(history, batch, as_of), "products")
    rows = warehouse.replace("silver", table, merged.drop(VERSION_KEY))
    warehouse.replace("silver", keys, merged.select("product_id", VERSION_KEY))
    return rows
