"""Business reports over the star schema and the clean order lines.

Each report is a function of a :class:`~goldleaf.plans.gold.Star` (or of the
silver order lines) returning a DataFrame, plus a ``*_job(spark, root)``
entry point that opens the raw tables in ``root``. Reports read fact rows
already carrying the dimension attributes they group on (see
``Star.facts``), which is what joining ``fact_sales`` back to a dimension by
surrogate key returns, minus two joins.

Aggregations are partial (map-side combined) before they shuffle, so a
customer or product holding a large share of the lines is collapsed in
every task first. Per-customer windows run on per-customer-and-day (or
month) aggregates, never on raw lines.

``*_SQL`` constants state the same reports in DuckDB SQL over the silver
tables (``silver_sales``, ...) and the star schema, for the reporting date
2026-01-01; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import match_key, month_start, months_between_starts, whole_years
from goldleaf.functions.dates import as_timestamp
from goldleaf.operators.joins import lookup, present_keys
from goldleaf.operators.ranking import count_below, top_k_with_ties
from goldleaf.plans.context import open_silver, open_star
from goldleaf.session import stored
from goldleaf.plans.gold import Star


def _revenue() -> F.Column:
    return F.sum("sales_amount")


def _units() -> F.Column:
    return F.sum("quantity").cast("long")


def _orders() -> F.Column:
    return F.countDistinct("order_number")


def _lines() -> F.Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------------------
# Flagship: revenue, units and orders per customer country and product category.


def star_query(
    star: Star,
    customer_by: Sequence[str] = (),
    product_by: Sequence[str] = (),
    period: str | None = None,
) -> DataFrame:
    """Revenue, units, distinct orders and lines grouped by dimension attributes.

    ``customer_by`` and ``product_by`` name dimension columns (NULL forms its
    own group: no customer or product row, or a missing attribute);
    ``period`` adds ``order_year`` ("year") or ``month`` ("month"). Both
    dimensions are always looked up, since a customer or product with two
    dimension rows turns one order line into two fact rows.
    """
    facts = star.facts(customer_cols=list(customer_by), product_cols=list(product_by))
    groups = [F.col("c_" + c).alias(c) for c in customer_by] + [F.col("p_" + c).alias(c) for c in product_by]
    if period == "year":
        groups.append(F.year("order_date").alias("order_year"))
    elif period == "month":
        groups.append(month_start("order_date").alias("month"))
    elif period is not None:
        raise ValueError(f"unknown period {period!r}")
    return facts.groupBy(*groups).agg(
        _revenue().alias("revenue"), _units().alias("units"), _orders().alias("orders"), _lines().alias("lines")
    )


def sales_by_country_category(star: Star) -> DataFrame:
    """Revenue, units, orders and lines per customer country and product category (the flagship report)."""
    return star_query(star, customer_by=["country"], product_by=["category"])


def sales_by_country_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`sales_by_country_category` over the raw tables in ``root``."""
    return sales_by_country_category(open_star(spark, root))


SALES_BY_COUNTRY_CATEGORY_SQL = """
WITH x AS (
  SELECT c.country, p.category, f.*
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT country, category, sum(sales_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM x GROUP BY country, category
"""


# ---------------------------------------------------------------------------
# Time series over the fact.


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue, units, distinct orders and lines per order month (fact rows with an order date)."""
    facts = star.facts().filter(F.col("order_date").isNotNull())
    return facts.groupBy(month_start("order_date").alias("month")).agg(
        _revenue().alias("revenue"), _units().alias("units"), _orders().alias("orders"), _lines().alias("lines")
    )


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`monthly_revenue` over the raw tables in ``root``."""
    return monthly_revenue(open_star(spark, root))


MONTHLY_REVENUE_SQL = """
WITH x AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM x GROUP BY 1
"""


def revenue_by_product_line_year(star: Star) -> DataFrame:
    """Revenue, units and lines per product line and order year; rows without a product form the NULL line."""
    facts = star.facts(product_cols=["product_line"]).filter(F.col("order_date").isNotNull())
    return facts.groupBy(
        F.col("p_product_line").alias("product_line"), F.year("order_date").alias("order_year")
    ).agg(_revenue().alias("revenue"), _units().alias("units"), _lines().alias("lines"))


def revenue_by_product_line_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`revenue_by_product_line_year` over the raw tables in ``root``."""
    return revenue_by_product_line_year(open_star(spark, root))


REVENUE_BY_PRODUCT_LINE_YEAR_SQL = """
WITH x AS (SELECT p.product_line, f.* FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL)
SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year, sum(sales_amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM x GROUP BY 1, 2
"""


def category_yoy_growth(star: Star) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and the growth rate."""
    facts = star.facts(product_cols=["category"]).filter(F.col("order_date").isNotNull())
    yearly = facts.groupBy(F.col("p_category").alias("category"), F.year("order_date").alias("order_year")).agg(
        F.coalesce(_revenue(), F.lit(0.0)).alias("revenue")
    )
    year_before = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    paired = yearly.withColumn("prev_revenue", F.max("revenue").over(year_before))
    growth = F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.nullif(F.col("prev_revenue"), F.lit(0.0)))
    return paired.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def category_yoy_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`category_yoy_growth` over the raw tables in ``root``."""
    return category_yoy_growth(open_star(spark, root))


CATEGORY_YOY_GROWTH_SQL = """
WITH y AS (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
             coalesce(sum(f.sales_amount), 0.0) AS revenue
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue,
       (a.revenue - b.revenue) / nullif(b.revenue, 0.0) AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""


# ---------------------------------------------------------------------------
# Customer analytics.


def customer_order_summary(star: Star) -> DataFrame:
    """Lifetime figures per customer: first and last order date, orders, lines, units and revenue."""
    facts = star.facts().filter(F.col("c_customer_id").isNotNull())
    return facts.groupBy(F.col("c_customer_id").alias("customer_id")).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _orders().alias("orders"),
        _lines().alias("lines"),
        _units().alias("units"),
        _revenue().alias("revenue"),
    )


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`customer_order_summary` over the raw tables in ``root``."""
    return customer_order_summary(open_star(spark, root))


_CUSTOMER_FACTS_SQL = """
WITH cf AS (SELECT c.customer_id, c.customer_number, c.birthdate, c.gender AS c_gender, f.*
       FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key),
summary AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_number) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
         sum(sales_amount) AS revenue
  FROM cf GROUP BY customer_id)
"""

CUSTOMER_ORDER_SUMMARY_SQL = _CUSTOMER_FACTS_SQL + "SELECT * FROM summary"


def rfm_scores(star: Star, as_of=None) -> DataFrame:
    """Recency, frequency, monetary value and 1-5 scores.

    A score counts the customers strictly below (or, for recency, above) a
    customer; :func:`count_below` computes those counts without a global sort.
    """
    day = as_timestamp(as_of).date()
    base = (
        customer_order_summary(star)
        .filter(F.col("last_order_date").isNotNull())
        .select(
            "customer_id",
            F.datediff(F.lit(day), F.col("last_order_date")).cast("int").alias("recency_days"),
            F.col("orders").alias("frequency"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("monetary"),
        )
        .withColumn("__neg_recency", -F.col("recency_days"))
    )
    # The summary feeds four counts and three joins.
    base = stored(base, "rfm")
    n = base.count()
    if n == 0:
        return base.drop("__neg_recency").select(
            "*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")]
        )
    scored = base
    for value, name in (("frequency", "__f_below"), ("monetary", "__m_below"), ("__neg_recency", "__r_above")):
        scored = count_below(scored, value, name, source=base)

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(n))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("__r_above").alias("r_score"),
        score("__f_below").alias("f_score"),
        score("__m_below").alias("m_score"),
    )


def rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`rfm_scores` over the raw tables in ``root``."""
    return rfm_scores(open_star(spark, root))


RFM_SCORES_SQL = (
    _CUSTOMER_FACTS_SQL
    + """,
b AS (SELECT customer_id, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
             orders AS frequency, coalesce(revenue, 0.0) AS monetary
      FROM summary WHERE last_order_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / n.n) AS INTEGER)
         AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / n.n) AS INTEGER)
         AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.monetary < b.monetary) / n.n) AS INTEGER)
         AS m_score
FROM b, n
"""
)


def _customer_months(star: Star) -> DataFrame:
    """(customer_id, month, revenue) for fact rows with a customer and an order date."""
    facts = star.facts().filter(F.col("c_customer_id").isNotNull() & F.col("order_date").isNotNull())
    return facts.groupBy(F.col("c_customer_id").alias("customer_id"), month_start("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("revenue")
    )


def cohort_retention(star: Star) -> DataFrame:
    """Active customers per first-purchase month and months since, with the share of the cohort."""
    months = _customer_months(star)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = months.withColumn("cohort_month", first).withColumn(
        "months_since", months_between_starts(F.col("month"), F.col("cohort_month")).cast("int")
    )
    active = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    # Everyone in a cohort bought in its first month, so that month's row holds the size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`cohort_retention` over the raw tables in ``root``."""
    return cohort_retention(open_star(spark, root))


_CUSTOMER_MONTHS_SQL = """
cm AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue
       FROM cf WHERE order_date IS NOT NULL GROUP BY 1, 2),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY 1)
"""

COHORT_RETENTION_SQL = (
    _CUSTOMER_FACTS_SQL
    + ","
    + _CUSTOMER_MONTHS_SQL.lstrip()
    + """,
t AS (SELECT c.cohort_month,
             CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER)
               AS months_since, m.customer_id
      FROM cm m JOIN cohorts c USING (customer_id)),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT t.cohort_month, t.months_since, s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM t JOIN s USING (cohort_month) GROUP BY t.cohort_month, t.months_since, s.cohort_size
"""
)


def new_vs_returning_revenue(star: Star) -> DataFrame:
    """Monthly revenue and customers split between first-month buyers and returning buyers."""
    months = _customer_months(star)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    is_new = F.col("month") == first
    tagged = months.withColumn("__new", is_new)
    return tagged.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("__new"), F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("__new"), F.col("revenue"))), F.lit(0.0)).alias("returning_revenue"),
        F.count(F.when(F.col("__new"), F.lit(1))).alias("new_customers"),
        F.count(F.when(~F.col("__new"), F.lit(1))).alias("returning_customers"),
    )


def new_vs_returning_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`new_vs_returning_revenue` over the raw tables in ``root``."""
    return new_vs_returning_revenue(open_star(spark, root))


NEW_VS_RETURNING_REVENUE_SQL = (
    _CUSTOMER_FACTS_SQL
    + ","
    + _CUSTOMER_MONTHS_SQL.lstrip()
    + """
SELECT m.month,
       coalesce(sum(CASE WHEN m.month = c.cohort_month THEN m.revenue END), 0.0) AS new_revenue,
       coalesce(sum(CASE WHEN m.month > c.cohort_month THEN m.revenue END), 0.0) AS returning_revenue,
       count(CASE WHEN m.month = c.cohort_month THEN 1 END) AS new_customers,
       count(CASE WHEN m.month > c.cohort_month THEN 1 END) AS returning_customers
FROM cm m JOIN cohorts c USING (customer_id) GROUP BY m.month
"""
)


def running_revenue_by_customer(star: Star) -> DataFrame:
    """Daily revenue per customer with the running total over that customer's days."""
    facts = star.facts().filter(F.col("c_customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = facts.groupBy(F.col("c_customer_id").alias("customer_id"), "order_date").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("day_revenue")
    )
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_revenue", F.sum("day_revenue").over(w))


def running_revenue_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`running_revenue_by_customer` over the raw tables in ``root``."""
    return running_revenue_by_customer(open_star(spark, root))


RUNNING_REVENUE_BY_CUSTOMER_SQL = (
    _CUSTOMER_FACTS_SQL
    + """,
d AS (SELECT customer_id, order_date, coalesce(sum(sales_amount), 0.0) AS day_revenue
      FROM cf WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, order_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY customer_id ORDER BY order_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
"""
)


def top_customers_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties at the cut kept.

    Orders are only counted for these customers, since distinct orders of all customers are nearly as many rows as the lines.
    """
    facts = star.facts(customer_cols=["customer_number"]).filter(F.col("c_customer_id").isNotNull())
    revenue = facts.groupBy(F.col("c_customer_id").alias("customer_id")).agg(F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))
    top = top_k_with_ties(stored(revenue, "customer_revenue"), "revenue", k)
    top = top.join(star.customer_rows(keys=False).select("customer_id", "customer_number"), "customer_id")
    lines = star.silver.sales.select("sales_customer_id", F.col("sales_order_num").alias("order_number"))
    per = lookup(lines, top, F.col("sales_customer_id"), F.col("customer_id"), how="inner").groupBy("customer_id", "revenue", "rank")
    out = per.agg(F.min("customer_number").alias("customer_number"), _orders().alias("orders"))
    return out.select("customer_id", "customer_number", "revenue", "orders", "rank")


def top_customers_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_customers_by_revenue` over the raw tables in ``root``."""
    return top_customers_by_revenue(open_star(spark, root))


TOP_CUSTOMERS_BY_REVENUE_SQL = (
    _CUSTOMER_FACTS_SQL
    + """,
c AS (SELECT customer_id, min(customer_number) AS customer_number,
             coalesce(sum(sales_amount), 0.0) AS revenue, count(DISTINCT order_number) AS orders
      FROM cf GROUP BY customer_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""
)


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products (dimension rows) with the highest revenue, ties at the cut kept."""
    facts = star.facts(product_cols=["product_key", "product_name"]).filter(
        F.col("p_product_key").isNotNull()
    )
    per = facts.groupBy(
        F.col("p_product_key").alias("product_key"),
        F.col("p_product_number").alias("product_number"),
        F.col("p_product_name").alias("product_name"),
    ).agg(F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))
    return top_k_with_ties(per, "revenue", k).select(
        "product_key", "product_number", "product_name", "revenue", "rank"
    )


def top_products_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`top_products_by_revenue` over the raw tables in ``root``."""
    return top_products_by_revenue(open_star(spark, root))


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH p AS (SELECT f.product_key, d.product_number, d.product_name, coalesce(sum(f.sales_amount), 0.0) AS revenue
      FROM fact_sales f JOIN dim_products d ON f.product_key = d.product_key
      GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 10
"""


def sales_by_age_band_gender(star: Star, as_of=None) -> DataFrame:
    """Distinct customers and revenue per ten-year age band (at ``as_of``) and gender."""
    facts = star.facts(customer_cols=["birthdate", "gender"]).filter(F.col("c_customer_id").isNotNull())
    age = whole_years(F.col("c_birthdate"), as_of)
    band = (F.floor(age / 10) * 10).cast("int")
    return facts.groupBy(band.alias("age_band"), F.col("c_gender").alias("gender")).agg(
        F.countDistinct("c_customer_id").alias("customers"), _revenue().alias("revenue")
    )


def sales_by_age_band_gender_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`sales_by_age_band_gender` over the raw tables in ``root``."""
    return sales_by_age_band_gender(open_star(spark, root))


SALES_BY_AGE_BAND_GENDER_SQL = (
    _CUSTOMER_FACTS_SQL
    + """,
a AS (SELECT * FROM cf)
SELECT CAST(10 * floor((year(DATE '2026-01-01') - year(birthdate)
             - CASE WHEN strftime(DATE '2026-01-01', '%m%d') < strftime(birthdate, '%m%d') THEN 1 ELSE 0 END) / 10)
            AS INTEGER) AS age_band,
       c_gender AS gender, count(DISTINCT customer_id) AS customers, sum(sales_amount) AS revenue
FROM a GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------------------
# Product and category analytics.


def margin_by_category(star: Star) -> DataFrame:
    """Revenue, cost at current product cost, margin and margin share per category."""
    facts = star.facts(product_cols=["category", "cost"]).filter(F.col("p_product_number").isNotNull())
    grouped = facts.groupBy(F.col("p_category").alias("category")).agg(
        _revenue().alias("revenue"), F.sum(F.col("quantity") * F.col("p_cost")).alias("cost")
    )
    margin = F.col("revenue") - F.col("cost")
    return grouped.select(
        "category",
        "revenue",
        "cost",
        margin.alias("margin"),
        F.try_divide(margin, F.nullif(F.col("revenue"), F.lit(0.0))).alias("margin_pct"),
    )


def margin_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`margin_by_category` over the raw tables in ``root``."""
    return margin_by_category(open_star(spark, root))


MARGIN_BY_CATEGORY_SQL = """
WITH g AS (SELECT p.category, sum(f.sales_amount) AS revenue, sum(f.quantity * p.cost) AS cost
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, revenue, cost, revenue - cost AS margin, (revenue - cost) / nullif(revenue, 0.0) AS margin_pct
FROM g
"""


def shipping_lead_times(star: Star) -> DataFrame:
    """Days from order to shipment per category, with the lines shipped before they were ordered."""
    facts = star.facts(product_cols=["category"]).filter(
        F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
    )
    d = F.datediff(F.col("shipping_date"), F.col("order_date"))
    return (
        facts.withColumn("__d", d)
        .groupBy(F.col("p_category").alias("category"))
        .agg(
            _lines().alias("lines"),
            F.avg("__d").alias("avg_days"),
            F.min("__d").cast("int").alias("min_days"),
            F.max("__d").cast("int").alias("max_days"),
            F.count(F.when(F.col("__d") < 0, F.lit(1))).alias("shipped_before_order"),
        )
    )


def shipping_lead_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`shipping_lead_times` over the raw tables in ``root``."""
    return shipping_lead_times(open_star(spark, root))


SHIPPING_LEAD_TIMES_SQL = """
WITH x AS (SELECT p.category, CAST(f.shipping_date - f.order_date AS INTEGER) AS d
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL)
SELECT category, count(*) AS lines, avg(d) AS avg_days, min(d) AS min_days, max(d) AS max_days,
       count(CASE WHEN d < 0 THEN 1 END) AS shipped_before_order
FROM x GROUP BY 1
"""


def approx_amount_quantiles_by_category(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of line amounts per category from a quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and task, so
    memory does not grow with the lines of a category; rank error is at most
    1/``accuracy`` of the lines.
    """
    facts = star.facts(product_cols=["category"]).filter(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = facts.groupBy(F.col("p_category").alias("category")).agg(_lines().alias("lines"), q.alias("__q"))
    return grouped.select(
        "category",
        "lines",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_amount_quantiles_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`approx_amount_quantiles_by_category` over the raw tables in ``root``."""
    return approx_amount_quantiles_by_category(open_star(spark, root))


# ---------------------------------------------------------------------------
# Reports over the clean order lines alone.


def order_totals(sales: DataFrame) -> DataFrame:
    """Lines, units, amount, first order date and distinct customers per order number."""
    return sales.groupBy(F.col("sales_order_num").alias("order_number")).agg(
        _lines().alias("lines"),
        F.sum("sales_quantity").cast("long").alias("units"),
        F.sum("sales_sales").alias("amount"),
        F.min("sales_order_date").alias("order_date"),
        F.countDistinct("sales_customer_id").alias("customers"),
    )


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`order_totals` over the raw tables in ``root``."""
    return order_totals(open_silver(spark, root).sales)


ORDER_TOTALS_SQL = """
SELECT sales_order_num AS order_number, count(*) AS lines, CAST(sum(sales_quantity) AS BIGINT) AS units,
       sum(sales_sales) AS amount, min(sales_order_date) AS order_date,
       count(DISTINCT sales_customer_id) AS customers
FROM silver_sales GROUP BY 1
"""


def late_shipments(sales: DataFrame) -> DataFrame:
    """Lines and lines shipped after their due date per order month."""
    dated = sales.filter(
        F.col("sales_order_date").isNotNull() & F.col("sales_ship_date").isNotNull() & F.col("sales_due_date").isNotNull()
    )
    grouped = dated.groupBy(month_start("sales_order_date").alias("month")).agg(
        _lines().alias("lines"),
        F.count(F.when(F.col("sales_ship_date") > F.col("sales_due_date"), F.lit(1))).alias("late_lines"),
    )
    return grouped.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def late_shipments_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`late_shipments` over the raw tables in ``root``."""
    return late_shipments(open_silver(spark, root).sales)


LATE_SHIPMENTS_SQL = """
WITH x AS (SELECT * FROM silver_sales
      WHERE sales_order_date IS NOT NULL AND sales_ship_date IS NOT NULL AND sales_due_date IS NOT NULL)
SELECT CAST(date_trunc('month', sales_order_date) AS DATE) AS month, count(*) AS lines,
       count(CASE WHEN sales_ship_date > sales_due_date THEN 1 END) AS late_lines,
       count(CASE WHEN sales_ship_date > sales_due_date THEN 1 END) / count(*) AS late_share
FROM x GROUP BY 1
"""


def daily_revenue_anomalies(sales: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` trailing standard deviations off the trailing mean.

    The daily series is one row per calendar day (days without lines are 0),
    so its size is bounded by the calendar span, not by the data; the
    trailing window runs over that small series.
    """
    dated = sales.filter(F.col("sales_order_date").isNotNull())
    daily = dated.groupBy(F.col("sales_order_date").alias("order_date")).agg(
        F.coalesce(F.sum("sales_sales"), F.lit(0.0)).alias("revenue")
    )
    daily = stored(daily, "days")
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("__day"))
    series = calendar.join(daily, calendar["__day"] == daily["order_date"], "left").select(
        F.col("__day").alias("order_date"), F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    w = Window.orderBy("order_date").rowsBetween(-window_days, -1)
    stats = series.select(
        "order_date",
        "revenue",
        F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("revenue").over(w).alias("trailing_mean"),
        F.stddev_samp("revenue").over(w).alias("trailing_std"),
    )
    z = (F.col("revenue") - F.col("trailing_mean")) / F.col("trailing_std")
    return stats.filter(
        (F.col("__n") == window_days)
        & (F.col("trailing_std") > 0)
        & (F.abs(F.col("revenue") - F.col("trailing_mean")) > threshold * F.col("trailing_std"))
    ).select("order_date", "revenue", "trailing_mean", "trailing_std", z.alias("z"))


def daily_revenue_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`daily_revenue_anomalies` over the raw tables in ``root``."""
    return daily_revenue_anomalies(open_silver(spark, root).sales)


DAILY_REVENUE_ANOMALIES_SQL = """
WITH d AS (SELECT sales_order_date AS order_date, coalesce(sum(sales_sales), 0.0) AS revenue
      FROM silver_sales WHERE sales_order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM d),
s AS (SELECT cal.order_date, coalesce(d.revenue, 0.0) AS revenue FROM cal LEFT JOIN d USING (order_date)),
t AS (SELECT order_date, revenue,
             count(*) OVER w AS n, avg(revenue) OVER w AS trailing_mean, stddev_samp(revenue) OVER w AS trailing_std
      FROM s WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, revenue, trailing_mean, trailing_std, (revenue - trailing_mean) / trailing_std AS z
FROM t WHERE n = 28 AND trailing_std > 0 AND abs(revenue - trailing_mean) > 3 * trailing_std
"""


def _product(c: str = "sales_product_key") -> F.Column:
    return F.upper(F.trim(F.col(c)))


def product_price_dispersion(sales: DataFrame) -> DataFrame:
    """Lines, distinct unit prices and the price range per product number."""
    lines = sales.filter(F.col("sales_product_key").isNotNull() & F.col("sales_price").isNotNull())
    return lines.groupBy(_product().alias("product_number")).agg(
        _lines().alias("lines"),
        F.countDistinct("sales_price").alias("distinct_prices"),
        F.min("sales_price").alias("min_price"),
        F.max("sales_price").alias("max_price"),
    )


def product_price_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`product_price_dispersion` over the raw tables in ``root``."""
    return product_price_dispersion(open_silver(spark, root).sales)


PRODUCT_PRICE_DISPERSION_SQL = """
WITH x AS (SELECT upper(trim(sales_product_key, ' ')) AS product_number, sales_price FROM silver_sales
      WHERE sales_product_key IS NOT NULL AND sales_price IS NOT NULL)
SELECT product_number, count(*) AS lines, count(DISTINCT sales_price) AS distinct_prices,
       min(sales_price) AS min_price, max(sales_price) AS max_price
FROM x GROUP BY 1
"""


def approx_distinct_customers_by_product(sales: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct buyers per product from HyperLogLog sketches of ``2**log_size`` cells (standard error 0.8% at 14).

    A sketch stays as small as its set, so rare products cost little.
    """
    lines = sales.filter(F.col("sales_product_key").isNotNull() & F.col("sales_customer_id").isNotNull())
    return lines.groupBy(_product().alias("product_number")).agg(
        _lines().alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sales_customer_id", F.lit(log_size))).cast("double").alias("approx_customers"),
    )


def approx_distinct_customers_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`approx_distinct_customers_by_product` over the raw tables in ``root``."""
    return approx_distinct_customers_by_product(open_silver(spark, root).sales)


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the lines.

    Counts are combined map-side per product, so the shuffle carries one row
    per product and task, and the reported counts are exact (well inside
    the allowed error).
    """
    lines = sales.filter(F.col("sales_product_key").isNotNull()).select(_product().alias("product_number"))
    counts = stored(lines.groupBy("product_number").agg(F.count(F.lit(1)).alias("__c")), "products")
    n = counts.agg(F.sum("__c")).first()[0] or 0
    return counts.filter(F.col("__c") >= F.lit(share * n)).select(
        "product_number", F.col("__c").cast("double").alias("approx_lines")
    )


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`approx_top_products` over the raw tables in ``root``."""
    return approx_top_products(open_silver(spark, root).sales)


def sales_cost_as_of_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each line's margin at the cost of the product version valid on its order date.

    An equi-join on the product number plus a date-range condition; the
    version table is measured and broadcast when small, otherwise lines of
    very frequent products are split off so no task holds them all.
    """
    versions = products.select(
        F.col("product_key").alias("__pk"),
        F.col("product_id"),
        F.col("product_cost").alias("cost"),
        F.col("product_start_date").alias("__start"),
        F.col("product_end_date").alias("__end"),
    )
    in_range = (F.col("__start") <= F.col("sales_order_date")) & (
        F.col("__end").isNull() | (F.col("sales_order_date") <= F.col("__end"))
    )
    joined = lookup(sales, versions, match_key("sales_product_key"), match_key(F.col("__pk")), extra=in_range)
    return joined.select(
        "sales_order_num",
        "sales_product_key",
        "sales_order_date",
        "product_id",
        "cost",
        (F.col("sales_sales") - F.col("sales_quantity") * F.col("cost")).alias("margin"),
    )


def sales_cost_as_of_order_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`sales_cost_as_of_order_date` over the raw tables in ``root``."""
    silver = open_silver(spark, root)
    return sales_cost_as_of_order_date(silver.sales, silver.products)


SALES_COST_AS_OF_ORDER_DATE_SQL = """
SELECT s.sales_order_num, s.sales_product_key, s.sales_order_date, p.product_id, p.product_cost AS cost,
       s.sales_sales - s.sales_quantity * p.product_cost AS margin
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sales_product_key, ' ')) = upper(rtrim(p.product_key, ' '))
 AND p.product_start_date <= s.sales_order_date
 AND (p.product_end_date IS NULL OR s.sales_order_date <= p.product_end_date)
"""


def inactive_customers(silver_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers with no order line (anti join against the distinct buying ids)."""
    buyers = present_keys(sales, F.col("sales_customer_id"), "__id")
    return silver_customers.join(buyers, silver_customers["customer_id"] == buyers["__id"], "left_anti").select(
        "customer_id", F.col("customer_key").alias("customer_number"), F.col("customer_create_date").alias("create_date")
    )


def inactive_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`inactive_customers` over the raw tables in ``root``."""
    silver = open_silver(spark, root)
    return inactive_customers(silver.customers, silver.sales)


INACTIVE_CUSTOMERS_SQL = """
WITH x AS (SELECT DISTINCT customer_id, customer_number, create_date FROM dim_customers)
SELECT * FROM x WHERE customer_id NOT IN (SELECT sales_customer_id FROM silver_sales
                                          WHERE sales_customer_id IS NOT NULL)
"""


def unsold_products(star: Star) -> DataFrame:
    """Current products that no order line refers to."""
    current = star.product_rows(keys=False)
    sold = present_keys(star.silver.sales, match_key("sales_product_key"), "__k")
    return current.join(sold, match_key("product_number") == F.col("__k"), "left_anti").select(
        "product_id", "product_number", "category", "start_date"
    )


def unsold_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`unsold_products` over the raw tables in ``root``."""
    return unsold_products(open_star(spark, root))


UNSOLD_PRODUCTS_SQL = """
WITH sold AS (SELECT DISTINCT upper(rtrim(sales_product_key, ' ')) AS k FROM silver_sales
         WHERE sales_product_key IS NOT NULL)
SELECT product_id, product_number, category, start_date FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM sold WHERE sold.k = upper(rtrim(d.product_number, ' ')))
"""


def valid_sales(star: Star) -> DataFrame:
    """Fact rows with both keys, an order date and a consistent positive amount (opt-in subset)."""
    fact = star.fact_sales()
    amount, price, qty = F.col("sales_amount"), F.col("price"), F.col("quantity")
    keep = (
        F.col("customer_key").isNotNull()
        & F.col("product_key").isNotNull()
        & F.col("order_date").isNotNull()
        & (qty > 0)
        & (price > 0)
        & (amount > 0)
        & (F.abs(amount - price * qty) <= F.lit(1e-9) * amount)
    )
    return fact.filter(keep)


def valid_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`valid_sales` over the raw tables in ``root``."""
    return valid_sales(open_star(spark, root))


VALID_SALES_SQL = """
SELECT * FROM fact_sales
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL
  AND quantity > 0 AND price > 0 AND sales_amount > 0
  AND abs(sales_amount - price * quantity) <= 1e-9 * sales_amount
"""


def sales_rollup_country_category_year(star: Star) -> DataFrame:
    """Revenue and lines by country, category and year with subtotals and a grand total."""
    facts = star.facts(customer_cols=["country"], product_cols=["category"]).select(
        F.col("c_country").alias("country"),
        F.col("p_category").alias("category"),
        F.year("order_date").alias("order_year"),
        "sales_amount",
    )
    level = (F.grouping("country") + F.grouping("category") + F.grouping("order_year")).cast("int")
    return facts.rollup("country", "category", "order_year").agg(
        level.alias("level"), _revenue().alias("revenue"), _lines().alias("lines")
    ).select("country", "category", "order_year", "level", "revenue", "lines")


def sales_rollup_country_category_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`sales_rollup_country_category_year` over the raw tables in ``root``."""
    return sales_rollup_country_category_year(open_star(spark, root))


SALES_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL = """
WITH x AS (SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
      FROM fact_sales f
      LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
      LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT country, category, order_year,
       CAST(grouping(country) + grouping(category) + grouping(order_year) AS INTEGER) AS level,
       sum(sales_amount) AS revenue, count(*) AS lines
FROM x GROUP BY ROLLUP (country, category, order_year)
"""


# ---------------------------------------------------------------------------
# Merchandising breakdowns.


def sales_by_subcategory_month(star: Star) -> DataFrame:
    """Revenue, units, orders and lines per product category, subcategory and order month."""
    return star_query(star, product_by=["category", "subcategory"], period="month")


def sales_by_subcategory_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`sales_by_subcategory_month` over the raw tables in ``root``."""
    return sales_by_subcategory_month(open_star(spark, root))


SALES_BY_SUBCATEGORY_MONTH_SQL = """
WITH x AS (SELECT p.category, p.subcategory, f.*
       FROM fact_sales f
       LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
       LEFT JOIN dim_products p ON f.product_key = p.product_key)
SELECT category, subcategory, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM x GROUP BY 1, 2, 3
"""


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders per month and number of distinct products in the order.

    An order's month is that of its earliest order date (NULL when it has
    none); its size counts distinct upper-cased, trimmed product numbers.
    Orders are sized first (one row per order), then counted.
    """
    product = F.upper(F.trim(F.col("sales_product_key")))
    per_order = sales.groupBy(F.col("sales_order_num").alias("order_number")).agg(
        month_start(F.min("sales_order_date")).alias("month"),
        F.countDistinct(F.when(product != "", product)).alias("products"),
        F.sum("sales_sales").alias("amount"),
    )
    return per_order.groupBy("month", "products").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`basket_size_distribution` over the raw tables in ``root``."""
    return basket_size_distribution(open_silver(spark, root).sales)


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT sales_order_num, CAST(date_trunc('month', min(sales_order_date)) AS DATE) AS month,
              count(DISTINCT CASE WHEN upper(trim(sales_product_key, ' ')) != ''
                                  THEN upper(trim(sales_product_key, ' ')) END) AS products,
              sum(sales_sales) AS amount
       FROM silver_sales GROUP BY 1)
SELECT month, products, count(*) AS orders, sum(amount) AS amount FROM o GROUP BY 1, 2
"""
