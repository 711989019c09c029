"""One best record for each party, merged from all its CRM record versions and ERP rows.

A party is a cluster of customer ids that share a customer number. Each attribute is chosen on its own: the newest known
value of the CRM, and the commonest known value of the ERP. ERP rows are counted by number and value before they are
joined, so a number with very many rows stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import decode_gender, decode_marital_status, match_key, prefer_source, trim_spaces
from goldleaf.functions.codes import UNKNOWN
from goldleaf.operators.joins import lookup
from goldleaf.plans.context import open_raw
from goldleaf.plans.identity import customer_identity_clusters
from goldleaf.plans.silver import silver_demographics, silver_locations
from goldleaf.session import stored


def best_value(value: Column, order: Column) -> Column:
    """Aggregate: the known value with the smallest ``order``, ties to the smallest value.

    "Unknown" is only taken where nothing is known, and NULL where there is no text at all. A NULL order comes last.
    """
    known = F.when(value.isNull() | (value == ""), 2).when(value == UNKNOWN, 1).otherwise(0)
    best = F.min(F.struct(known.alias("known"), order.isNull().alias("unordered"), order.alias("order"), value.alias("value")))
    return F.when(best["known"] < 2, best["value"])


def erp_values(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of each customer number with each ERP value: number, attribute, value, rows."""

    def counted(rows: DataFrame, attribute: str, column: str) -> DataFrame:
        value = F.col(column).cast("string").alias("value")
        return rows.groupBy(match_key("cid").alias("number"), F.lit(attribute).alias("attribute"), value).agg(F.count(F.lit(1)).alias("rows"))

    sources = [(demographics, "birthdate", "bdate"), (demographics, "erp_gender", "gen"), (locations, "country", "cntry")]
    first, *others = [counted(*source) for source in sources]
    for rows in others:
        first = first.unionAll(rows)
    return first


def golden_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, as_of=None) -> DataFrame:
    """One row for each party in the raw CRM ``customers``, with the attributes of the raw ERP rows of its numbers.

    Rows without a customer id belong to no party. Birth dates after ``as_of`` (default: the reporting date) are left out.
    """
    parties = customer_identity_clusters(customers).select(F.col("customer_id").alias("member"), F.col("cluster_id").alias("party_id"))
    records = lookup(customers, parties, F.col("customer_id"), F.col("member"), how="inner").select(
        "party_id",
        "customer_id",
        trim_spaces("customer_key").alias("customer_number"),
        trim_spaces("customer_firstname").alias("first_name"),
        trim_spaces("customer_lastname").alias("last_name"),
        decode_marital_status("customer_marital_status").alias("marital_status"),
        decode_gender("customer_gender").alias("crm_gender"),
        (-F.unix_date("customer_create_date")).alias("age"),
    )
    records = stored(records, "party-records")
    chosen = ["customer_number", "first_name", "last_name", "marital_status", "crm_gender"]
    crm = records.groupBy("party_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"), *[best_value(F.col(c), F.col("age")).alias(c) for c in chosen]
    )
    numbers = records.select("party_id", match_key("customer_number").alias("party_number")).distinct()
    values = erp_values(silver_demographics(demographics, as_of), silver_locations(locations, as_of))
    owned = values.join(numbers, F.col("number") == F.col("party_number")).groupBy("party_id", "attribute", "value").agg(F.sum("rows").alias("rows"))
    best = owned.groupBy("party_id", "attribute").agg(best_value(F.col("value"), -F.col("rows")).alias("value"))
    erp = best.groupBy("party_id").agg(
        *[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in ("birthdate", "erp_gender", "country")]
    )
    return crm.join(erp, "party_id", "left").select(
        "party_id",
        "customer_ids",
        *chosen[:4],
        prefer_source("crm_gender", "erp_gender").alias("gender"),
        F.col("birthdate").cast("date").alias("birthdate"),
        "country",
    )


def golden_customers_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Best records of the parties in the raw tables in ``root``."""
    raw = open_raw(spark, root)
    return golden_customers(raw.crm_customer_info, raw.erp_cust_az12, raw.erp_loc_a101, as_of)
