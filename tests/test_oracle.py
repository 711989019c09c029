"""Each job that has a statement in SQL, compared with DuckDB over the same tables.

The statements read the raw tables, the silver tables and the star schema. What
these hold is tested against rows worked out by hand in ``test_star.py``. Run on the small scale and on the copy with NULLs, repeated rows and
repeated keys.
"""

import pytest

from goldleaf.plans import baskets, checks, identity, reports
from helpers import norm, rows_of, same_rows

CASES = [
    (reports.sales_by_country_category_job, reports.SALES_BY_COUNTRY_CATEGORY_SQL),
    (reports.monthly_revenue_job, reports.MONTHLY_REVENUE_SQL),
    (reports.revenue_by_product_line_year_job, reports.REVENUE_BY_PRODUCT_LINE_YEAR_SQL),
    (reports.category_yoy_growth_job, reports.CATEGORY_YOY_GROWTH_SQL),
    (reports.customer_order_summary_job, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.rfm_scores_job, reports.RFM_SCORES_SQL),
    (reports.cohort_retention_job, reports.COHORT_RETENTION_SQL),
    (reports.new_vs_returning_revenue_job, reports.NEW_VS_RETURNING_REVENUE_SQL),
    (reports.running_revenue_by_customer_job, reports.RUNNING_REVENUE_BY_CUSTOMER_SQL),
    (reports.top_customers_by_revenue_job, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (reports.top_products_by_revenue_job, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.sales_by_age_band_gender_job, reports.SALES_BY_AGE_BAND_GENDER_SQL),
    (reports.margin_by_category_job, reports.MARGIN_BY_CATEGORY_SQL),
    (reports.shipping_lead_times_job, reports.SHIPPING_LEAD_TIMES_SQL),
    (reports.order_totals_job, reports.ORDER_TOTALS_SQL),
    (reports.late_shipments_job, reports.LATE_SHIPMENTS_SQL),
    (reports.daily_revenue_anomalies_job, reports.DAILY_REVENUE_ANOMALIES_SQL),
    (reports.product_price_dispersion_job, reports.PRODUCT_PRICE_DISPERSION_SQL),
    (reports.sales_cost_as_of_order_date_job, reports.SALES_COST_AS_OF_ORDER_DATE_SQL),
    (reports.inactive_customers_job, reports.INACTIVE_CUSTOMERS_SQL),
    (reports.unsold_products_job, reports.UNSOLD_PRODUCTS_SQL),
    (reports.valid_sales_job, reports.VALID_SALES_SQL),
    (reports.sales_rollup_country_category_year_job, reports.SALES_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL),
    (reports.sales_by_subcategory_month_job, reports.SALES_BY_SUBCATEGORY_MONTH_SQL),
    (reports.basket_size_distribution_job, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (checks.check_dim_keys_unique_job, checks.CHECK_DIM_KEYS_UNIQUE_SQL),
    (checks.check_fact_references_job, checks.CHECK_FACT_REFERENCES_SQL),
    (checks.check_amount_rule_job, checks.CHECK_AMOUNT_RULE_SQL),
    (checks.check_code_domains_job, checks.CHECK_CODE_DOMAINS_SQL),
    (checks.check_sales_grain_job, checks.CHECK_SALES_GRAIN_SQL),
    (checks.duplicate_sales_lines_job, checks.DUPLICATE_SALES_LINES_SQL),
    (checks.invalid_sales_dates_job, checks.INVALID_SALES_DATES_SQL),
    (checks.erp_orphan_rows_job, checks.ERP_ORPHAN_ROWS_SQL),
    (checks.product_version_issues_job, checks.PRODUCT_VERSION_ISSUES_SQL),
    (checks.layer_reconciliation_job, checks.LAYER_RECONCILIATION_SQL),
    (identity.customer_identity_clusters_job, identity.CUSTOMER_IDENTITY_CLUSTERS_SQL),
    (baskets.product_pair_co_purchase_job, baskets.PRODUCT_PAIR_CO_PURCHASE_SQL),
    (baskets.association_rules_job, baskets.ASSOCIATION_RULES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, warehouse_sql, scale, job, sql):
    root = f"{data_dir}/{scale}"
    got = job(spark, root)
    result = warehouse_sql(root).execute(sql)
    assert got.columns == [d[0] for d in result.description]
    expected = sorted(
        [tuple(norm(v) for v in r) for r in result.fetchall()],
        key=lambda row: tuple((x is None, str(x)) for x in row),
    )
    assert same_rows(rows_of(got), expected)
