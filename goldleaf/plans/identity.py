"""Customer identity clusters: CRM ids that share a customer number, transitively.

Ids and numbers form a bipartite graph. Instead of linking every pair of ids
under a shared number (quadratic in a popular number), each id is linked to
the smallest id of each of its numbers, a star per number; the stars have
the same connected components. Components come from
:func:`goldleaf.operators.graph.connected_components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import squeeze_spaces
from goldleaf.operators.graph import connected_components
from goldleaf.operators.joins import lookup
from goldleaf.plans.context import open_raw


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster CRM customer ids that share a customer number, directly or through other ids."""
    rows = raw_customers.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id"), squeeze_spaces("customer_key").alias("number")
    )
    links = rows.filter(F.col("number").isNotNull() & (F.col("number") != "")).distinct()
    hubs = links.groupBy("number").agg(F.min("customer_id").alias("hub"))
    stars = lookup(links, hubs.withColumnRenamed("number", "__num"), F.col("number"), F.col("__num")).select(
        F.col("customer_id").alias("src"), F.col("hub").alias("dst")
    )
    nodes = rows.select(F.col("customer_id").alias("node")).distinct()
    components = connected_components(nodes, stars)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    numbers = (
        links.join(components, links["customer_id"] == components["node"])
        .groupBy("component")
        .agg(F.countDistinct("number").alias("numbers"))
    )
    return (
        components.join(sizes, "component")
        .join(numbers, "component", "left")
        .select(
            F.col("node").alias("customer_id"),
            F.col("component").alias("cluster_id"),
            F.col("cluster_size").cast("long"),
            F.coalesce(F.col("numbers"), F.lit(0)).cast("long").alias("numbers"),
        )
    )


def customer_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`customer_identity_clusters` over the raw tables in ``root``."""
    return customer_identity_clusters(open_raw(spark, root).crm_customer_info)


# The same clusters in DuckDB SQL, for tests: reachability by a recursive
# query over the id-number links.
CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
links AS (
  SELECT DISTINCT customer_id, upper(replace(customer_key, ' ', '')) AS number
  FROM crm_customer_info
  WHERE customer_id IS NOT NULL AND customer_key IS NOT NULL AND replace(customer_key, ' ', '') != ''),
pairs AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b USING (number)),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
ids AS (SELECT DISTINCT customer_id FROM crm_customer_info WHERE customer_id IS NOT NULL),
cl AS (
  SELECT i.customer_id, coalesce(min(r.dst), i.customer_id) AS cluster_id
  FROM ids i LEFT JOIN reach r ON r.src = i.customer_id GROUP BY i.customer_id),
sz AS (SELECT cluster_id, count(*) AS cluster_size FROM cl GROUP BY 1),
nm AS (SELECT cl.cluster_id, count(DISTINCT l.number) AS numbers FROM cl JOIN links l USING (customer_id) GROUP BY 1)
SELECT cl.customer_id, cl.cluster_id, sz.cluster_size, coalesce(nm.numbers, 0) AS numbers
FROM cl JOIN sz USING (cluster_id) LEFT JOIN nm USING (cluster_id)
"""
