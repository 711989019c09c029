"""Market-basket analysis of orders: co-purchased product pairs and association rules.

Baskets are the distinct products of each order. Products in too few orders
are dropped before any pair is formed, and only pairs are counted, not larger
sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.joins import lookup
from goldleaf.plans.context import open_silver
from goldleaf.session import stored

# Products of a basket that are paired in one step.
BLOCK = 500


def order_items(sales: DataFrame) -> DataFrame:
    """Distinct (order_number, product) pairs, products upper-cased, trimmed and non-empty."""
    product = F.upper(F.trim(F.col("sales_product_key")))
    return (
        sales.select(F.col("sales_order_num").alias("order_number"), product.alias("product"))
        .filter(F.col("product").isNotNull() & (F.col("product") != ""))
        .distinct()
    )


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Every pair of products in the sorted ``items`` of each basket, the smaller one as ``product_a``.

    A basket of more than ``BLOCK`` products, such as an order number shared by very many lines, is cut into blocks. Each
    two of them are paired on their own, so its pairs are made by many tasks.
    """
    size = F.size("items")
    small = baskets.filter(size <= BLOCK).select(F.col("items").alias("first"), F.col("items").alias("second"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / BLOCK).cast("int")), lambda i: F.slice("items", i * BLOCK + 1, F.lit(BLOCK)))
    large = baskets.filter(size > BLOCK).select(blocks.alias("blocks")).select("blocks", F.posexplode("blocks").alias("at", "first"))
    large = large.select("first", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("second"))
    # A fixed number of partitions: by their size in bytes, all of these rows would seem to fit one task.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = F.transform(
        "first", lambda a: F.transform(F.filter("second", lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    )
    return small.unionAll(large.repartition(tasks, "first", "second")).select(F.inline(F.flatten(pair)))


def basket_counts(sales: DataFrame, least: Callable[[int], float]) -> tuple[DataFrame, DataFrame, int]:
    """(product, orders), (product_a, product_b, both) and the number of orders with a product.

    ``least`` gives, from the number of orders, how many a pair must be in.
    Products in fewer orders cannot be in such a pair and are dropped first;
    the pairs of an order are counted before they cross the network.
    """
    items = stored(order_items(sales), "basket-items")
    n = items.select("order_number").distinct().count()
    singles = stored(items.groupBy("product").agg(F.count("*").alias("orders")).filter(F.col("orders") >= least(n)), "basket-products")
    kept = lookup(items, singles.select(F.col("product").alias("__p")), F.col("product"), F.col("__p"), how="inner").drop("__p")
    baskets = kept.groupBy("order_number").agg(F.array_sort(F.collect_list("product")).alias("items"))
    both = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("both"))
    return singles, both.filter(F.col("both") >= least(n)), n


def product_pair_co_purchase(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders."""
    _, both, _ = basket_counts(sales, lambda n: min_orders)
    return both.withColumnRenamed("both", "orders")


def product_pair_co_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`product_pair_co_purchase` over the raw tables in ``root``."""
    return product_pair_co_purchase(open_silver(spark, root).sales)


def association_rules(sales: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """One-to-one rules A -> B with support, confidence and lift."""
    singles, both, n = basket_counts(sales, lambda n: min_support * n - 1e-6)
    both = stored(both, "basket-pairs")
    rules = both.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "both").unionByName(
        both.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "both")
    )
    first, second = (singles.select(F.col("product").alias(f"__{x}"), F.col("orders").alias(f"__{x}_orders")) for x in "ab")
    rules = lookup(rules, first, F.col("antecedent"), F.col("__a"), how="inner")
    rules = lookup(rules, second, F.col("consequent"), F.col("__b"), how="inner")
    return rules.select(
        "antecedent",
        "consequent",
        (F.col("both") / n).alias("support"),
        (F.col("both") / F.col("__a_orders")).alias("confidence"),
        (F.col("both") / F.col("__a_orders") / (F.col("__b_orders") / n)).alias("lift"),
    ).filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`association_rules` over the raw tables in ``root``."""
    return association_rules(open_silver(spark, root).sales)


_BASKET_SQL = """
WITH items AS (
  SELECT DISTINCT sales_order_num AS o, upper(trim(sales_product_key, ' ')) AS p FROM silver_sales
  WHERE sales_product_key IS NOT NULL AND trim(sales_product_key, ' ') != ''),
pair AS (SELECT a.p AS a, b.p AS b, count(*) AS both_orders FROM items a JOIN items b ON a.o = b.o AND a.p != b.p
         GROUP BY 1, 2),
single AS (SELECT p, count(*) AS orders FROM items GROUP BY 1),
n AS (SELECT count(DISTINCT o) AS n FROM items)
"""

PRODUCT_PAIR_CO_PURCHASE_SQL = _BASKET_SQL + """
SELECT a AS product_a, b AS product_b, both_orders AS orders FROM pair WHERE a < b AND both_orders >= 20
"""

ASSOCIATION_RULES_SQL = _BASKET_SQL + """
SELECT pair.a AS antecedent, pair.b AS consequent, both_orders / n.n AS support,
       both_orders / sa.orders AS confidence, (both_orders / sa.orders) / (sb.orders / n.n) AS lift
FROM pair JOIN single sa ON sa.p = pair.a JOIN single sb ON sb.p = pair.b, n
WHERE both_orders / n.n >= 0.001 AND both_orders / sa.orders >= 0.1
"""
