"""Silver layer: the six clean tables, each a pure function of its raw table.

Sales, demographics, locations and categories are single ``select``s (no
shuffle). Customers keep the newest version per id (one keyed shuffle,
cut to one row per key and task before it moves); products derive validity
ranges from the next version's start (one keyed shuffle).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    decode_gender,
    decode_marital_status,
    decode_product_line,
    fill_default,
    key_category,
    key_suffix,
    match_key,
    null_future_date,
    parse_int_date,
    repair_amount,
    repair_price,
    standardize_country,
    standardize_gender,
    strip_prefix,
    strip_separator,
    trim_spaces,
)
from goldleaf.functions.dates import as_timestamp
from goldleaf.operators.versions import close_versions, drop_null_keys, latest_per_key
from goldleaf.sources.schemas import SILVER, conform
from goldleaf.sources.tables import RawTables


def load_stamp(as_of) -> F.Column:
    """``dwh_create_date`` literal (timestamp without time zone)."""
    return F.lit(as_timestamp(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def silver_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """Newest record version per customer id, names trimmed, codes decoded."""
    latest = latest_per_key(drop_null_keys(raw, ["customer_id"]), ["customer_id"], "customer_create_date")
    out = latest.select(
        "customer_id",
        trim_spaces("customer_key").alias("customer_key"),
        trim_spaces("customer_firstname").alias("customer_firstname"),
        trim_spaces("customer_lastname").alias("customer_lastname"),
        decode_marital_status("customer_marital_status").alias("customer_marital_status"),
        decode_gender("customer_gender").alias("customer_gender"),
        "customer_create_date",
        load_stamp(as_of).alias("dwh_create_date"),
    )
    return conform(out, SILVER["crm_customer_info"])


def silver_products(raw: DataFrame, as_of=None) -> DataFrame:
    """Every product version, key split into number and category, validity derived.

    The source end date is ignored: a version ends the day before the next
    version of the same raw key starts (keys compared ignoring case and
    trailing spaces); the latest version is open-ended.
    """
    ranged = close_versions(
        raw, match_key("product_key"), "product_start_date", "product_end_date", tie_breakers=["product_id"]
    )
    out = ranged.select(
        "product_id",
        key_suffix("product_key").alias("product_key"),
        key_category("product_key").alias("product_category_id"),
        trim_spaces("product_name").alias("product_name"),
        fill_default("product_cost", 0.0).alias("product_cost"),
        decode_product_line("product_line").alias("product_line"),
        "product_start_date",
        "product_end_date",
        load_stamp(as_of).alias("dwh_create_date"),
    )
    return conform(out, SILVER["crm_product_info"])


def clean_sales_columns(df: DataFrame) -> list:
    """The cleaned order-line columns, as expressions over raw columns."""
    a, q, p = F.col("sales_sales"), F.col("sales_quantity"), F.col("sales_price")
    return [
        trim_spaces("sales_order_num").alias("sales_order_num"),
        trim_spaces("sales_product_key").alias("sales_product_key"),
        F.col("sales_customer_id"),
        parse_int_date("sales_order_date").alias("sales_order_date"),
        parse_int_date("sales_ship_date").alias("sales_ship_date"),
        parse_int_date("sales_due_date").alias("sales_due_date"),
        repair_amount(a, q, p).alias("sales_sales"),
        F.col("sales_quantity"),
        repair_price(a, q, p).alias("sales_price"),
    ]


def silver_sales(raw: DataFrame, as_of=None) -> DataFrame:
    """Every order line: keys trimmed, dates parsed, amount and price repaired from the raw row."""
    out = raw.select(*clean_sales_columns(raw), load_stamp(as_of).alias("dwh_create_date"))
    return conform(out, SILVER["crm_sales_details"])


def silver_demographics(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP demographics: NAS prefix dropped from ids, future birth dates nulled, gender standardized."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_date("bdate", as_timestamp(as_of)).alias("bdate"),
        standardize_gender("gen").alias("gen"),
        load_stamp(as_of).alias("dwh_create_date"),
    )
    return conform(out, SILVER["erp_cust_az12"])


def silver_locations(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP locations: dashes removed from ids, country codes written as names."""
    out = raw.select(
        strip_separator("cid", "-").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        load_stamp(as_of).alias("dwh_create_date"),
    )
    return conform(out, SILVER["erp_loc_a101"])


def silver_categories(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP categories copied unchanged, with the load stamp."""
    out = raw.select("id", "cat", "subcat", "maintenance", load_stamp(as_of).alias("dwh_create_date"))
    return conform(out, SILVER["erp_px_cat_g1v2"])


# Silver table builders in load order, keyed by table name.
SILVER_BUILDERS = {
    "crm_customer_info": silver_customers,
    "crm_product_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


class SilverTables:
    """One snapshot of the six clean tables, each built on first use."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_customer_info")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_product_info")

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")

    @classmethod
    def from_raw(cls, raw: RawTables, as_of=None) -> SilverTables:
        return cls(
            {
                name: (lambda name=name, build=build: build(raw.table(name), as_of))
                for name, build in SILVER_BUILDERS.items()
            }
        )

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> SilverTables:
        return cls({name: (lambda name=name: tables[name]) for name in SILVER_BUILDERS})
