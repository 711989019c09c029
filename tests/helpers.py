import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted([tuple(norm(v) for v in r) for r in df.collect()], key=_key)


def same_rows(a, b, rel=1e-9):
    """Multiset equality with a relative tolerance on floats."""
    if len(a) != len(b):
        return False
    for r1, r2 in zip(a, b):
        if len(r1) != len(r2):
            return False
        for x, y in zip(r1, r2):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > rel * max(1.0, abs(y)) + 1e-6:
                    return False
            elif x != y:
                return False
    return True


def duck(root, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


RAW_TABLES = [
    "crm_customer_info",
    "crm_product_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "sales_feed_lines",
]

AS_OF = dt.datetime(2025, 1, 1)
