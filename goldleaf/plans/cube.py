"""A stored sales cube: revenue, lines and distinct customers by month, country and category.

The cube holds one row for each combination, with exact sums and a sketch of the customers behind it. Sketches can be merged,
so every coarser grouping is answered from the cube alone, distinct customers included, and newly delivered order lines are
added as a small cube of their own. The order lines that are already counted are never read again.

Distinct customers are estimated with a standard error of 0.8%; everything else is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.dates import month_start
from goldleaf.operators.joins import lookup
from goldleaf.plans.loads import filled_warehouse
from goldleaf.plans.sales_files import apply_sales_files
from goldleaf.sources.tables import read_table
from goldleaf.sources.warehouse import Warehouse

CUBE, FACT = "sales_cube", "fact_sales"
BY = ["month", "country", "category"]
# 2**14 cells in a sketch.
SKETCH_BITS = 14


def cube_cells(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, lines and a sketch of the customers of the fact rows, by month, country and category."""
    who = customers.select(F.col("customer_key").alias("c_key"), "customer_id", "country")
    what = products.select(F.col("product_key").alias("p_key"), "category")
    rows = lookup(fact, who, F.col("customer_key"), F.col("c_key"))
    rows = lookup(rows, what, F.col("product_key"), F.col("p_key"))
    return rows.groupBy(month_start("order_date").alias("month"), "country", "category").agg(
        F.sum("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"),
    )


def update_cube(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Add the fact rows that ``gold.sales_cube`` does not hold yet; with ``rebuild``, or at first, all of them.

    Rebuild the cube after gold was published anew: dimension attributes may have changed.
    """
    dimensions = [warehouse.table("gold", name) for name in ("dim_customers", "dim_products")]
    batches = warehouse.parts("gold", FACT)
    if rebuild or not warehouse.exists("gold", CUBE):
        warehouse.replace("gold", CUBE, cube_cells(warehouse.table("gold", FACT), *dimensions))
        warehouse.fold("gold", CUBE, list(batches))
    for batch, rows in batches.items():
        if not warehouse.has_part("gold", CUBE, batch):
            warehouse.extend("gold", CUBE, cube_cells(rows, *dimensions), batch)


def sales_by(cube: DataFrame) -> DataFrame:
    """All eight groupings of the cube; ``grouped_by`` names the columns of a row's grouping."""
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in BY]))
    return cube.cube(*BY).agg(
        F.array_join(names, ",").alias("grouped_by"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"),
    ).select("grouped_by", *BY, "revenue", "lines", "approx_customers")


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the cube of the warehouse built from ``root``, add the delivered files to it, and read all its groupings."""
    warehouse = filled_warehouse(spark, root, "cube")
    update_cube(warehouse)
    apply_sales_files(warehouse, read_table(spark, root, "sales_feed_lines"))
    update_cube(warehouse)
    return sales_by(warehouse.table("gold", CUBE))
