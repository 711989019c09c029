"""Gold layer: the customer and product dimensions and the sales fact.

The fact is built by two lookups from the order lines. The lookups measure
their dimension side first: small dimensions are broadcast so the order
lines never shuffle; a large one takes a shuffle join in which keys holding
a big share of the lines are dealt to many tasks.

Joins that build a dimension (customers with their ERP rows, products with
categories) join tables of like size and leave the strategy to Spark's
planner and adaptive execution.

Surrogate keys are numbered by :func:`goldleaf.operators.keys.surrogate_key`,
with ties broken by every remaining column so each evaluation of a
dimension gives every row the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import match_key, prefer_source
from goldleaf.operators.joins import BROADCAST_BYTES, fits_broadcast, hot_keys, lookup
from goldleaf.operators.keys import surrogate_key
from goldleaf.operators.shaping import current_versions, project_rename
from goldleaf.plans.silver import SilverTables
from goldleaf.session import stored

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "birthdate",
    "create_date",
    "customer_key",
    "gender",
]
DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
    "product_key",
]
# Silver product columns and their dimension names, in dimension order.
PRODUCT_NAMES = {
    "product_id": "product_id",
    "product_key": "product_number",
    "product_name": "product_name",
    "product_category_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "product_cost": "cost",
    "product_line": "product_line",
    "product_start_date": "start_date",
}
FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "price",
    "quantity",
    "sales_amount",
]


def customer_profile(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date, gender fallback and country (no key yet).

    Every ERP row matching a customer adds a row; the match ignores case and
    trailing spaces of the customer number.
    """
    demo = demographics.select(F.col("cid").alias("__demo_cid"), "bdate", F.col("gen").alias("__erp_gen"))
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    joined = lookup(customers, demo, match_key("customer_key"), match_key(F.col("__demo_cid")), measure=False)
    joined = lookup(joined, loc, match_key("customer_key"), match_key(F.col("__loc_cid")), measure=False)
    return joined.select(
        "customer_id",
        F.col("customer_key").alias("customer_number"),
        F.col("customer_firstname").alias("first_name"),
        F.col("customer_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("customer_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        F.col("customer_create_date").alias("create_date"),
        prefer_source(F.col("customer_gender"), F.col("__erp_gen")).alias("gender"),
    )


def dim_customers(silver: SilverTables) -> DataFrame:
    """Customer dimension numbered 1..N in customer_id order."""
    profile = customer_profile(silver.customers, silver.demographics, silver.locations)
    keyed = surrogate_key(profile, ["customer_id"], "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open-ended product versions with category names (no key yet)."""
    current = current_versions(products, "product_end_date")
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = lookup(current, cats, match_key("product_category_id"), match_key(F.col("__cat_id")), measure=False)
    return project_rename(joined, PRODUCT_NAMES)


def dim_products(silver: SilverTables) -> DataFrame:
    """Product dimension numbered 1..N by (start_date NULLs first, product_id)."""
    current = current_products(silver.products, silver.categories)
    return surrogate_key(current, ["start_date", "product_id"], "product_key").select(*DIM_PRODUCT_COLUMNS)


def sales_with_dimensions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_cols: Sequence[str] = (),
    product_cols: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Order lines looked up in both dimensions, carrying the requested dimension columns.

    ``customers`` and ``products`` are dimension rows (with or without
    surrogate keys). Each output row is one (line, customer row, product row)
    match; lines without a match keep one row with NULL dimension columns.
    Dimension columns come out prefixed ``c_`` and ``p_``.
    """
    cust = customers.select(*[F.col(c).alias("c_" + c) for c in dict.fromkeys(["customer_id", *customer_cols])])
    prod = products.select(*[F.col(c).alias("p_" + c) for c in dict.fromkeys(["product_number", *product_cols])])
    out = lookup(sales, cust, F.col("sales_customer_id"), F.col("c_customer_id"), broadcast_bytes=broadcast_bytes)
    # Hot products are counted on the order lines themselves, not on the result of the first lookup.
    product = match_key("sales_product_key")
    hot = [] if fits_broadcast(prod, broadcast_bytes) else hot_keys(sales, product)
    return lookup(out, prod, product, match_key(F.col("p_product_number")), broadcast_bytes=broadcast_bytes, hot=hot)


def fact_rows(lines: DataFrame) -> list:
    """Fact columns over the output of :func:`sales_with_dimensions` with both keys."""
    return [
        F.col("sales_order_num").alias("order_number"),
        F.col("p_product_key").alias("product_key"),
        F.col("c_customer_key").alias("customer_key"),
        F.col("sales_order_date").alias("order_date"),
        F.col("sales_ship_date").alias("shipping_date"),
        F.col("sales_due_date").alias("due_date"),
        F.col("sales_price").alias("price"),
        F.col("sales_quantity").alias("quantity"),
        F.col("sales_sales").alias("sales_amount"),
    ]


def fact_sales(sales: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Sales fact at order-line grain with both surrogate keys (NULL when unmatched)."""
    lines = sales_with_dimensions(sales, dim_c, dim_p, ["customer_key"], ["product_key"])
    return lines.select(*fact_rows(lines))


class Star:
    """The star schema of one silver snapshot.

    ``facts`` gives fact rows enriched with dimension attributes in one pass,
    which is what a fact row joined back to its dimension by surrogate key
    returns, without the extra joins.
    """

    def __init__(self, silver: SilverTables):
        self.silver = silver
        self._written: dict[str, DataFrame] = {}

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Dimension rows, written on first use: reports count them to choose a join, and then join them."""
        if name not in self._written:
            self._written[name] = stored(build(), name)
        return self._written[name]

    @property
    def dim_customers(self) -> DataFrame:
        return self._once("dim_customers", lambda: dim_customers(self.silver))

    @property
    def dim_products(self) -> DataFrame:
        return self._once("dim_products", lambda: dim_products(self.silver))

    def customer_rows(self, keys: bool) -> DataFrame:
        if keys:
            return self.dim_customers
        parts = (self.silver.customers, self.silver.demographics, self.silver.locations)
        return self._once("customers", lambda: customer_profile(*parts))

    def product_rows(self, keys: bool) -> DataFrame:
        if keys:
            return self.dim_products
        return self._once("products", lambda: current_products(self.silver.products, self.silver.categories))

    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver.sales, self.dim_customers, self.dim_products)

    def facts(self, customer_cols: Sequence[str] = (), product_cols: Sequence[str] = ()) -> DataFrame:
        """Fact measures plus ``c_*`` and ``p_*`` dimension columns.

        Columns: order_number, order_date, shipping_date, due_date, price,
        quantity, sales_amount, c_customer_id (NULL without a customer row),
        p_product_number (NULL without a product row) and the requested
        columns. A dimension is numbered only if its surrogate key is requested.
        """
        lines = sales_with_dimensions(
            self.silver.sales,
            self.customer_rows(keys="customer_key" in customer_cols),
            self.product_rows(keys="product_key" in product_cols),
            customer_cols,
            product_cols,
        )
        extra = [c for c in lines.columns if c.startswith("c_") or c.startswith("p_")]
        return lines.select(
            F.col("sales_order_num").alias("order_number"),
            F.col("sales_order_date").alias("order_date"),
            F.col("sales_ship_date").alias("shipping_date"),
            F.col("sales_due_date").alias("due_date"),
            F.col("sales_price").alias("price"),
            F.col("sales_quantity").alias("quantity"),
            F.col("sales_sales").alias("sales_amount"),
            *extra,
        )
