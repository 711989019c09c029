"""Fixed schemas of the raw (bronze) feeds and the clean (silver) tables.

Feeds bind by position to these schemas; nothing is inferred. ``MAX_LENGTHS``
holds the longest string each raw column accepts; longer values reject the
row at ingest.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name type, ..."`` with simple types, built without a running session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


BRONZE = {
    "crm_customer_info": _schema(
        "customer_id bigint, customer_key string, customer_firstname string, customer_lastname string, "
        "customer_marital_status string, customer_gender string, customer_create_date date"
    ),
    "crm_product_info": _schema(
        "product_id bigint, product_key string, product_name string, product_cost double, "
        "product_line string, product_start_date date, product_end_date date"
    ),
    "crm_sales_details": _schema(
        "sales_order_num string, sales_product_key string, sales_customer_id bigint, sales_order_date int, "
        "sales_ship_date int, sales_due_date int, sales_sales double, sales_quantity int, sales_price double"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Load order: CRM feeds first, then ERP feeds.
FEED_ORDER = [
    "crm_customer_info",
    "crm_product_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
]

# Widest accepted string per raw column: 50 characters, 10 for short codes.
SHORT_CODES = {
    "crm_customer_info": ("customer_marital_status", "customer_gender"),
    "crm_product_info": ("product_line",),
    "erp_cust_az12": ("gen",),
}
DEFAULT_MAX_LENGTH = 50
SHORT_MAX_LENGTH = 10


def max_lengths(table: str) -> dict[str, int]:
    """Longest accepted text per string column of a raw table."""
    short = set(SHORT_CODES.get(table, ()))
    return {
        f.name: SHORT_MAX_LENGTH if f.name in short else DEFAULT_MAX_LENGTH
        for f in BRONZE[table].fields
        if isinstance(f.dataType, T.StringType)
    }


SILVER = {
    "crm_customer_info": _schema(
        "customer_id bigint, customer_key string, customer_firstname string, customer_lastname string, "
        "customer_marital_status string, customer_gender string, customer_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_product_info": _schema(
        "product_id bigint, product_key string, product_category_id string, product_name string, "
        "product_cost double, product_line string, product_start_date date, product_end_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sales_order_num string, sales_product_key string, sales_customer_id bigint, sales_order_date date, "
        "sales_ship_date date, sales_due_date date, sales_sales double, sales_quantity int, sales_price double, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to ``schema`` by column name, in schema order."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
