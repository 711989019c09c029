"""Data-quality checks: each returns the offending rows or keys, empty when clean.

The checks make the warehouse's documented rules testable: unique natural
keys in the dimensions, resolvable fact references, the amount rule, known
code values, the one-row-per-order-line grain, and consistent raw feeds.
Every check is one or two aggregations, combined map-side before they
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import match_key, parse_int_date, undecoded_values
from goldleaf.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from goldleaf.operators.joins import present_keys
from goldleaf.operators.versions import version_conflicts
from goldleaf.plans.context import open_raw, open_silver, open_star
from goldleaf.plans.gold import Star, sales_with_dimensions
from goldleaf.sources.schemas import BRONZE, FEED_ORDER
from goldleaf.sources.tables import RawTables


def check_unique(df: DataFrame, key, dimension: str) -> DataFrame:
    """Key values held by more than one row, and the NULL key when present."""
    counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    flagged = counted.filter((F.col("rows") > 1) | F.col("key_value").isNull())
    return flagged.select(F.lit(dimension).alias("dimension"), "key_value", "rows")


def check_references(fact: DataFrame, dimension: DataFrame, fact_key, dim_key) -> DataFrame:
    """Fact rows whose key matches no dimension row (NULL keys never match).

    The dimension's keys are deduplicated first, so the anti join moves one
    row per key.
    """
    keys = present_keys(dimension, dim_key, "__ref")
    return fact.join(keys, fact_key == keys["__ref"], "left_anti")


def check_domain(df: DataFrame, column: str, allowed) -> DataFrame:
    """Present, non-blank values of ``column`` outside ``allowed`` (compared trimmed and upper-cased), with counts."""
    bad = df.filter(undecoded_values(column, allowed))
    return bad.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))


def check_dim_keys_unique(star: Star) -> DataFrame:
    """Natural keys held by more than one dimension row, or NULL, in both dimensions."""
    customers = check_unique(
        star.customer_rows(keys=False), F.col("customer_id").cast("string"), "dim_customers"
    )
    products = check_unique(star.product_rows(keys=False), F.col("product_number"), "dim_products")
    return customers.unionByName(products)


def check_dim_keys_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`check_dim_keys_unique` over the raw tables in ``root``."""
    return check_dim_keys_unique(open_star(spark, root))


CHECK_DIM_KEYS_UNIQUE_SQL = """
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS rows
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM dim_products
GROUP BY product_number HAVING count(*) > 1 OR product_number IS NULL
"""


def check_fact_references(star: Star) -> DataFrame:
    """Order lines whose customer or product has no dimension row, by source value."""
    sales = star.silver.sales
    # Lines are counted per source value first, so a value with many lines reaches the join as one row.
    lines = F.count(F.lit(1)).alias("lines")
    no_customer = check_references(
        sales.groupBy("sales_customer_id").agg(lines),
        star.customer_rows(keys=False),
        F.col("sales_customer_id"),
        F.col("customer_id"),
    )
    no_product = check_references(
        sales.groupBy("sales_product_key").agg(lines),
        star.product_rows(keys=False),
        match_key("sales_product_key"),
        match_key("product_number"),
    )
    return no_customer.select(
        F.lit("customer").alias("side"), F.col("sales_customer_id").cast("string").alias("source_value"), "lines"
    ).unionByName(
        no_product.select(F.lit("product").alias("side"), F.col("sales_product_key").alias("source_value"), "lines")
    )


def check_fact_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`check_fact_references` over the raw tables in ``root``."""
    return check_fact_references(open_star(spark, root))


CHECK_FACT_REFERENCES_SQL = """
SELECT 'customer' AS side, CAST(sales_customer_id AS VARCHAR) AS source_value, count(*) AS lines
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = s.sales_customer_id)
GROUP BY 2
UNION ALL
SELECT 'product', sales_product_key, count(*)
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products d
                  WHERE upper(rtrim(d.product_number, ' ')) = upper(rtrim(s.sales_product_key, ' ')))
GROUP BY 2
"""


def check_amount_rule(sales: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Lines breaking amount = price x quantity, or missing a term."""
    a, p, q = F.col("sales_sales"), F.col("sales_price"), F.col("sales_quantity")
    missing = a.isNull() | p.isNull() | q.isNull()
    mismatch = F.abs(a - p * q) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a))
    reason = F.when(missing, F.lit("missing")).when(mismatch, F.lit("mismatch"))
    return (
        sales.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "sales_order_num",
            "sales_product_key",
            "sales_customer_id",
            "sales_sales",
            "sales_quantity",
            "sales_price",
            "reason",
        )
    )


def check_amount_rule_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`check_amount_rule` over the raw tables in ``root``."""
    return check_amount_rule(open_silver(spark, root).sales)


CHECK_AMOUNT_RULE_SQL = """
SELECT sales_order_num, sales_product_key, sales_customer_id, sales_sales, sales_quantity, sales_price,
       CASE WHEN sales_sales IS NULL OR sales_price IS NULL OR sales_quantity IS NULL THEN 'missing'
            ELSE 'mismatch' END AS reason
FROM silver_sales
WHERE sales_sales IS NULL OR sales_price IS NULL OR sales_quantity IS NULL
   OR abs(sales_sales - sales_price * sales_quantity) > 1e-9 * greatest(1.0, abs(sales_sales))
"""


# Code columns and the values their decoders accept (trimmed, upper-cased).
CODE_DOMAINS = [
    ("crm_customer_info", "customer_marital_status", sorted(MARITAL_STATUS)),
    ("crm_customer_info", "customer_gender", sorted(CRM_GENDER)),
    ("crm_product_info", "product_line", sorted(PRODUCT_LINE)),
    ("erp_cust_az12", "gen", sorted(ERP_GENDER)),
]


def check_code_domains(raw: RawTables) -> DataFrame:
    """Present, non-blank raw code values that decode to Unknown, with counts."""
    parts = []
    for table, column, accepted in CODE_DOMAINS:
        parts.append(
            check_domain(raw.table(table), column, accepted).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_code_domains_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`check_code_domains` over the raw tables in ``root``."""
    return check_code_domains(open_raw(spark, root))


CHECK_CODE_DOMAINS_SQL = """
SELECT 'crm_customer_info' AS table_name, 'customer_marital_status' AS column_name,
       customer_marital_status AS raw_value, count(*) AS rows
FROM crm_customer_info
WHERE trim(customer_marital_status, ' ') != '' AND upper(trim(customer_marital_status, ' ')) NOT IN ('M', 'S')
GROUP BY 3
UNION ALL
SELECT 'crm_customer_info', 'customer_gender', customer_gender, count(*) FROM crm_customer_info
WHERE trim(customer_gender, ' ') != '' AND upper(trim(customer_gender, ' ')) NOT IN ('M', 'F') GROUP BY 3
UNION ALL
SELECT 'crm_product_info', 'product_line', product_line, count(*) FROM crm_product_info
WHERE trim(product_line, ' ') != '' AND upper(trim(product_line, ' ')) NOT IN ('R', 'M', 'T', 'S') GROUP BY 3
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12
WHERE trim(gen, ' ') != '' AND upper(trim(gen, ' ')) NOT IN ('M', 'F', 'MALE', 'FEMALE') GROUP BY 3
"""


def check_sales_grain(star: Star) -> DataFrame:
    """Orders whose line count differs between the clean lines and the fact.

    A line becomes one fact row for each pair of its customer and product
    rows. So each line is given its numbers of matches, and one pass over the
    lines counts both sides.
    """
    rows = F.count(F.lit(1)).alias("rows")
    customers = star.customer_rows(keys=False).groupBy("customer_id").agg(rows)
    products = star.product_rows(keys=False).groupBy(match_key("product_number").alias("product_number")).agg(rows)
    lines = sales_with_dimensions(star.silver.sales, customers, products, ["rows"], ["rows"])
    fact_rows = F.coalesce(F.col("c_rows"), F.lit(1)) * F.coalesce(F.col("p_rows"), F.lit(1))
    counted = lines.groupBy(F.col("sales_order_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("silver_lines"), F.sum(fact_rows).alias("fact_lines")
    )
    return counted.filter(F.col("silver_lines") != F.col("fact_lines"))


def check_sales_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`check_sales_grain` over the raw tables in ``root``."""
    return check_sales_grain(open_star(spark, root))


CHECK_SALES_GRAIN_SQL = """
WITH s AS (SELECT sales_order_num AS order_number, count(*) AS n FROM silver_sales GROUP BY 1),
f AS (SELECT order_number, count(*) AS n FROM fact_sales GROUP BY 1)
SELECT coalesce(s.order_number, f.order_number) AS order_number, coalesce(s.n, 0) AS silver_lines,
       coalesce(f.n, 0) AS fact_lines
FROM s FULL JOIN f ON s.order_number IS NOT DISTINCT FROM f.order_number
WHERE coalesce(s.n, 0) != coalesce(f.n, 0)
"""


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Groups of two or more identical raw lines (NULLs equal), with their size."""
    cols = BRONZE["crm_sales_details"].names
    return (
        raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    )


def duplicate_sales_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`duplicate_sales_lines` over the raw tables in ``root``."""
    return duplicate_sales_lines(open_raw(spark, root).crm_sales_details)


DUPLICATE_SALES_LINES_SQL = """
SELECT sales_order_num, sales_product_key, sales_customer_id, sales_order_date, sales_ship_date, sales_due_date,
       sales_sales, sales_quantity, sales_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""


def customer_key_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Customer ids whose versions carry different customer numbers.

    Rows are first counted per (id, number), so the per-id step sees one row
    per distinct number, however many versions an id has.
    """
    rows = raw_customers.filter(F.col("customer_id").isNotNull() & F.col("customer_key").isNotNull())
    pairs = rows.groupBy("customer_id", F.trim("customer_key").alias("number")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_id = pairs.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("number")).alias("numbers"), F.sum("__n").alias("rows")
    )
    return per_id.filter(F.size("numbers") > 1).select("customer_id", "numbers", F.col("rows").cast("long"))


def customer_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`customer_key_conflicts` over the raw tables in ``root``."""
    return customer_key_conflicts(open_raw(spark, root).crm_customer_info)


def invalid_sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw integer dates that are not valid yyyyMMdd days, counted per column and value."""
    cols = ["sales_order_date", "sales_ship_date", "sales_due_date"]
    long = raw_sales.select(*cols).unpivot([], cols, "column_name", "raw_value")
    bad = long.filter(F.col("raw_value").isNotNull() & parse_int_date(F.col("raw_value")).isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def invalid_sales_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`invalid_sales_dates` over the raw tables in ``root``."""
    return invalid_sales_dates(open_raw(spark, root).crm_sales_details)


INVALID_SALES_DATES_SQL = """
WITH l AS (
  SELECT 'sales_order_date' AS column_name, sales_order_date AS raw_value FROM crm_sales_details
  UNION ALL SELECT 'sales_ship_date', sales_ship_date FROM crm_sales_details
  UNION ALL SELECT 'sales_due_date', sales_due_date FROM crm_sales_details)
SELECT column_name, raw_value, count(*) AS rows FROM l
WHERE raw_value IS NOT NULL
  AND (length(CAST(raw_value AS VARCHAR)) != 8 OR try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') IS NULL)
GROUP BY 1, 2
"""


def erp_orphan_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP rows matching no customer number (compared ignoring case and trailing spaces)."""
    known = present_keys(customers, match_key("customer_key"), "__k")
    parts = []
    for source, df in (("demographics", demographics), ("locations", locations)):
        orphans = df.join(known, match_key("cid") == known["__k"], "left_anti")
        parts.append(
            orphans.groupBy("cid").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(source).alias("source"), "cid", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


def erp_orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`erp_orphan_rows` over the raw tables in ``root``."""
    silver = open_silver(spark, root)
    return erp_orphan_rows(silver.customers, silver.demographics, silver.locations)


ERP_ORPHAN_ROWS_SQL = """
WITH k AS (SELECT DISTINCT upper(rtrim(customer_key, ' ')) AS k FROM silver_customers WHERE customer_key IS NOT NULL)
SELECT 'demographics' AS source, cid, count(*) AS rows FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.k = upper(rtrim(d.cid, ' '))) GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*) FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.k = upper(rtrim(l.cid, ' '))) GROUP BY cid
"""


def product_version_issues(raw_products: DataFrame) -> DataFrame:
    """Versions whose stated end date is before their start or reaches the next version."""
    flagged = version_conflicts(
        raw_products, match_key("product_key"), "product_start_date", "product_end_date", ["product_id"]
    )
    return flagged.filter(
        F.col("product_start_date").isNotNull() & F.col("product_end_date").isNotNull()
    ).select("product_id", "product_key", "product_start_date", "product_end_date", "issue")


def product_version_issues_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`product_version_issues` over the raw tables in ``root``."""
    return product_version_issues(open_raw(spark, root).crm_product_info)


PRODUCT_VERSION_ISSUES_SQL = """
WITH v AS (
  SELECT *, lead(product_start_date) OVER (PARTITION BY upper(rtrim(product_key, ' '))
                                           ORDER BY product_start_date NULLS FIRST, product_id) AS next_start
  FROM crm_product_info)
SELECT product_id, product_key, product_start_date, product_end_date,
       CASE WHEN product_end_date < product_start_date THEN 'end_before_start' ELSE 'overlaps_next' END AS issue
FROM v
WHERE product_start_date IS NOT NULL AND product_end_date IS NOT NULL
  AND (product_end_date < product_start_date OR (next_start IS NOT NULL AND product_end_date >= next_start))
"""


def layer_reconciliation(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Row counts, amount totals, NULL amounts and distinct orders in bronze, silver and gold."""

    def summarize(df: DataFrame, layer: str, amount: str, order: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(amount).alias("amount"),
            F.count(F.when(F.col(amount).isNull(), F.lit(1))).alias("null_amounts"),
            F.countDistinct(order).alias("orders"),
        ).select(F.lit(layer).alias("layer"), "rows", "amount", "null_amounts", "orders")

    return (
        summarize(raw_sales, "bronze", "sales_sales", "sales_order_num")
        .unionByName(summarize(star.silver.sales, "silver", "sales_sales", "sales_order_num"))
        .unionByName(summarize(star.facts(), "gold", "sales_amount", "order_number"))
    )


def layer_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`layer_reconciliation` over the raw tables in ``root``."""
    return layer_reconciliation(open_raw(spark, root).crm_sales_details, open_star(spark, root))


LAYER_RECONCILIATION_SQL = """
SELECT 'bronze' AS layer, count(*) AS rows, sum(sales_sales) AS amount,
       count(*) - count(sales_sales) AS null_amounts, count(DISTINCT sales_order_num) AS orders
FROM crm_sales_details
UNION ALL
SELECT 'silver', count(*), sum(sales_sales), count(*) - count(sales_sales), count(DISTINCT sales_order_num)
FROM silver_sales
UNION ALL
SELECT 'gold', count(*), sum(sales_amount), count(*) - count(sales_amount), count(DISTINCT order_number)
FROM fact_sales
"""


def bronze_column_profile(raw: RawTables) -> DataFrame:
    """Rows, NULLs, distinct values and string lengths of every raw column.

    One aggregation per table computes every column's figures in a single
    scan; the wide result is turned into one row per column.
    """
    parts = []
    for table in FEED_ORDER:
        schema = BRONZE[table]
        df = raw.table(table)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in schema.fields:
            c = F.col(f.name)
            aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"{f.name}__nulls"))
            aggs.append(F.countDistinct(c).alias(f"{f.name}__distinct"))
            if f.dataType.simpleString() == "string":
                aggs.append(F.min(F.length(c)).alias(f"{f.name}__min"))
                aggs.append(F.max(F.length(c)).alias(f"{f.name}__max"))
            else:
                aggs.append(F.lit(None).cast("int").alias(f"{f.name}__min"))
                aggs.append(F.lit(None).cast("int").alias(f"{f.name}__max"))
        wide = df.agg(*aggs)
        per_column = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"{f.name}__nulls").cast("long").alias("nulls"),
                        F.col(f"{f.name}__distinct").cast("long").alias("distinct_values"),
                        F.col(f"{f.name}__min").cast("int").alias("min_length"),
                        F.col(f"{f.name}__max").cast("int").alias("max_length"),
                    )
                    for f in schema.fields
                ]
            )
        )
        parts.append(
            wide.select(F.col("__rows").alias("rows"), per_column.alias("c")).select(
                F.lit(table).alias("table_name"),
                "c.column_name",
                F.col("rows").cast("long").alias("rows"),
                "c.nulls",
                "c.distinct_values",
                "c.min_length",
                "c.max_length",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`bronze_column_profile` over the raw tables in ``root``."""
    return bronze_column_profile(open_raw(spark, root))
