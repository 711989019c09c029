"""A small star schema and its reports against rows worked out by hand.

The invented raw rows hold an outdated customer version, a customer with two
demographic rows, an unknown customer and product, a replaced product version,
missing and invalid dates, and amounts and prices to repair.
"""

import datetime as dt

import pytest
from helpers import rows_of, same_rows

from goldleaf.plans import checks, reports
from goldleaf.plans.gold import Star
from goldleaf.plans.silver import SILVER_BUILDERS, SilverTables
from goldleaf.sources.schemas import BRONZE

D = dt.date
ONE, TWO, THREE = "CU000000000001", "CU000000000002", "CU000000000003"

RAW = {
    "crm_customer_info": [
        (1, f" {ONE} ", " Ada", "Ng ", "m", "F", D(2020, 1, 1)),
        (1, ONE, "Adah", "Ng", "S", "F", D(2019, 1, 1)),
        (2, TWO, "Bo", "Li", "x", None, D(2020, 2, 1)),
        (3, THREE, "Cy", "Oh", None, " ", D(2020, 3, 1)),
        (None, "CU000000000009", "No", "Id", "S", "M", D(2020, 1, 1)),
    ],
    "erp_cust_az12": [
        (f"NAS{ONE}", D(1980, 6, 15), "Male"),
        (TWO, D(1990, 12, 31), " female "),
        (TWO, D(2030, 1, 1), "M"),
    ],
    "erp_loc_a101": [("CU-000000000001", "DE"), ("CU-000000000002", " USA ")],
    "crm_product_info": [
        (10, "CA-TE-TENT-1", "Tent ", 50.0, "R ", D(2019, 1, 1), None),
        (11, "CA-TE-TENT-1", "Tent", 60.0, "R", D(2020, 7, 1), None),
        (12, "XX-YY-MUG-1", "Mug", None, None, D(2019, 1, 1), None),
        (13, "CA-TE-LAMP-1", "Lamp", 5.0, "s", D(2019, 1, 1), D(2018, 1, 1)),
    ],
    "erp_px_cat_g1v2": [("CA_TE", "Camping", "Tents", "Yes")],
    "crm_sales_details": [
        ("SO1 ", "TENT-1", 1, 20200105, 20200107, 20200110, 100.0, 1, 100.0),
        ("SO1", "mug-1", 1, 20200105, 20200112, 20200110, None, 2, 10.0),
        ("SO2", "TENT-1", 2, 20200710, 20200712, 20200720, 90.0, 1, -90.0),
        ("SO3", "GONE", 1, 20210201, 0, None, 7.0, 3, 10.0),
        ("SO4", "TENT-1", -1, 20230230, 5489, None, 40.0, 1, None),
        ("SO5", "MUG-1", 1, 20200203, 20200204, 20200210, 20.0, 2, 10.0),
    ],
}

JAN, FEB, JUL, LATER = D(2020, 1, 1), D(2020, 2, 1), D(2020, 7, 1), D(2021, 2, 1)
FACTS = [
    ("SO1", 3, 1, D(2020, 1, 5), D(2020, 1, 7), D(2020, 1, 10), 100.0, 1, 100.0),
    ("SO1", 1, 1, D(2020, 1, 5), D(2020, 1, 12), D(2020, 1, 10), 10.0, 2, 20.0),
    ("SO2", 3, 2, D(2020, 7, 10), D(2020, 7, 12), D(2020, 7, 20), 90.0, 1, 90.0),
    ("SO2", 3, 3, D(2020, 7, 10), D(2020, 7, 12), D(2020, 7, 20), 90.0, 1, 90.0),
    ("SO3", None, 1, LATER, None, None, 10.0, 3, 30.0),
    ("SO4", 3, None, None, None, None, 40.0, 1, 40.0),
    ("SO5", 1, 1, D(2020, 2, 3), D(2020, 2, 4), D(2020, 2, 10), 10.0, 2, 20.0),
]

CASES = {
    "dim_customers": (lambda s: s.dim_customers, [
        (1, ONE, "Ada", "Ng", "Germany", "Married", D(1980, 6, 15), D(2020, 1, 1), 1, "Female"),
        (2, TWO, "Bo", "Li", "United States", "Unknown", None, D(2020, 2, 1), 2, "Male"),
        (2, TWO, "Bo", "Li", "United States", "Unknown", D(1990, 12, 31), D(2020, 2, 1), 3, "Female"),
        (3, THREE, "Cy", "Oh", None, "Unknown", None, D(2020, 3, 1), 4, "Unknown"),
    ]),
    "dim_products": (lambda s: s.dim_products, [
        (12, "MUG-1", "Mug", "XX_YY", None, None, None, 0.0, "Unknown", D(2019, 1, 1), 1),
        (13, "LAMP-1", "Lamp", "CA_TE", "Camping", "Tents", "Yes", 5.0, "Other Sales", D(2019, 1, 1), 2),
        (11, "TENT-1", "Tent", "CA_TE", "Camping", "Tents", "Yes", 60.0, "Road", D(2020, 7, 1), 3),
    ]),
    # The amount of SO4 stays, as no price contradicts it, and gives the price.
    "fact_sales": (lambda s: s.fact_sales(), FACTS),
    "valid_sales": (reports.valid_sales, [f for f in FACTS if f[0] in ("SO1", "SO2", "SO5")]),
    "country_category": (reports.sales_by_country_category, [
        ("Germany", "Camping", 100.0, 1, 1, 1),
        ("Germany", None, 70.0, 7, 3, 3),
        ("United States", "Camping", 180.0, 2, 1, 2),
        (None, "Camping", 40.0, 1, 1, 1),
    ]),
    "monthly_revenue": (reports.monthly_revenue, [
        (JAN, 120.0, 3, 1, 2), (FEB, 20.0, 2, 1, 1), (JUL, 180.0, 2, 1, 2), (LATER, 30.0, 3, 1, 1),
    ]),
    "product_line_year": (reports.revenue_by_product_line_year, [
        ("Road", 2020, 280.0, 3, 3), ("Unknown", 2020, 40.0, 4, 2), (None, 2021, 30.0, 3, 1),
    ]),
    "yoy_growth": (reports.category_yoy_growth, [
        ("Camping", 2020, 280.0, None, None), (None, 2020, 40.0, None, None), (None, 2021, 30.0, 40.0, -0.25),
    ]),
    "order_summary": (reports.customer_order_summary, [
        (1, D(2020, 1, 5), LATER, 3, 4, 8, 170.0), (2, D(2020, 7, 10), D(2020, 7, 10), 1, 2, 2, 180.0),
    ]),
    "rfm_scores": (reports.rfm_scores, [(1, 1795, 3, 170.0, 3, 3, 1), (2, 2001, 1, 180.0, 1, 1, 3)]),
    "cohort_retention": (reports.cohort_retention, [
        (JAN, 0, 1, 1, 1.0), (JAN, 1, 1, 1, 1.0), (JAN, 13, 1, 1, 1.0), (JUL, 0, 1, 1, 1.0),
    ]),
    "new_vs_returning": (reports.new_vs_returning_revenue, [
        (JAN, 120.0, 0.0, 1, 0), (FEB, 0.0, 20.0, 0, 1), (JUL, 180.0, 0.0, 1, 0), (LATER, 0.0, 30.0, 0, 1),
    ]),
    "running_revenue": (reports.running_revenue_by_customer, [
        (1, D(2020, 1, 5), 120.0, 120.0), (1, D(2020, 2, 3), 20.0, 140.0), (1, LATER, 30.0, 170.0),
        (2, D(2020, 7, 10), 180.0, 180.0),
    ]),
    "top_customers": (reports.top_customers_by_revenue, [(2, TWO, 180.0, 1, 1), (1, ONE, 170.0, 3, 2)]),
    "top_products": (reports.top_products_by_revenue, [(3, "TENT-1", "Tent", 320.0, 1), (1, "MUG-1", "Mug", 40.0, 2)]),
    "age_band_gender": (reports.sales_by_age_band_gender, [
        (40, "Female", 1, 170.0), (30, "Female", 1, 90.0), (None, "Male", 1, 90.0),
    ]),
    "lead_times": (reports.shipping_lead_times, [("Camping", 3, 2.0, 2, 2, 0), (None, 2, 4.0, 1, 7, 0)]),
    "order_totals": (lambda s: reports.order_totals(s.silver.sales), [
        ("SO1", 2, 3, 120.0, D(2020, 1, 5), 1), ("SO2", 1, 1, 90.0, D(2020, 7, 10), 1), ("SO3", 1, 3, 30.0, LATER, 1),
        ("SO4", 1, 1, 40.0, None, 1), ("SO5", 1, 2, 20.0, D(2020, 2, 3), 1),
    ]),
    "late_shipments": (lambda s: reports.late_shipments(s.silver.sales), [
        (JAN, 2, 1, 0.5), (FEB, 1, 0, 0.0), (JUL, 1, 0, 0.0),
    ]),
    "price_dispersion": (lambda s: reports.product_price_dispersion(s.silver.sales), [
        ("TENT-1", 3, 3, 40.0, 100.0), ("MUG-1", 2, 1, 10.0, 10.0), ("GONE", 1, 1, 10.0, 10.0),
    ]),
    "cost_at_order_date": (lambda s: reports.sales_cost_as_of_order_date(s.silver.sales, s.silver.products), [
        ("SO1", "TENT-1", D(2020, 1, 5), 10, 50.0, 50.0), ("SO1", "mug-1", D(2020, 1, 5), 12, 0.0, 20.0),
        ("SO2", "TENT-1", D(2020, 7, 10), 11, 60.0, 30.0), ("SO3", "GONE", LATER, None, None, None),
        ("SO4", "TENT-1", None, None, None, None), ("SO5", "MUG-1", D(2020, 2, 3), 12, 0.0, 20.0),
    ]),
    "inactive_customers": (lambda s: reports.inactive_customers(s.silver.customers, s.silver.sales), [(3, THREE, D(2020, 3, 1))]),
    "unsold_products": (reports.unsold_products, [(13, "LAMP-1", "Camping", D(2019, 1, 1))]),
    "sales_grain": (checks.check_sales_grain, [("SO2", 1, 2)]),
    "unique_keys": (checks.check_dim_keys_unique, [("dim_customers", "2", 2)]),
    "references": (checks.check_fact_references, [("customer", "-1", 1), ("product", "GONE", 1)]),
}


@pytest.fixture(scope="module")
def star(spark):
    raw = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in RAW.items()}
    return Star(SilverTables.from_tables({t: build(raw[t]) for t, build in SILVER_BUILDERS.items()}))


@pytest.mark.parametrize("case", CASES)
def test_worked_out_rows(star, case):
    build, expected = CASES[case]
    got = rows_of(build(star))
    assert same_rows(got, sorted(expected, key=lambda row: tuple((x is None, str(x)) for x in row))), got


def test_orders_are_only_counted_for_the_top_customers(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(reports, "top_k_with_ties", lambda df, *args, real=reports.top_k_with_ties: ranked.append(df.columns) or real(df, *args))
    sales = [
        ("SO1", "TENT-1", 3, None, None, None, 50.0, 1, 50.0),
        ("SO2 ", "TENT-1", 1, None, None, None, 50.0, 1, 50.0),
        ("SO2", None, 1, None, None, None, None, None, None),
        ("SO3", "TENT-1", 2, None, None, None, 20.0, 1, 20.0),
        ("SO4", "TENT-1", None, None, None, None, 90.0, 1, 90.0),
    ]
    raw = {t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in (RAW | {"crm_sales_details": sales}).items()}
    star = Star(SilverTables.from_tables({t: build(raw[t]) for t, build in SILVER_BUILDERS.items()}))
    got = rows_of(reports.top_customers_by_revenue(star, 1))
    assert same_rows(got, [(1, ONE, 50.0, 1, 1), (3, THREE, 50.0, 1, 1)]), got
    assert ranked == [["customer_id", "revenue"]]
