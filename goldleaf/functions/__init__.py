"""Column-level rules: each returns a Spark Column built from built-ins."""

from goldleaf.functions.codes import (
    decode_gender,
    decode_marital_status,
    decode_product_line,
    map_codes,
    prefer_source,
    standardize_country,
    standardize_gender,
    undecoded_values,
)
from goldleaf.functions.dates import (
    is_invalid_int_date,
    month_start,
    months_between_starts,
    null_future_date,
    parse_int_date,
    whole_years,
)
from goldleaf.functions.money import fill_default, repair_amount, repair_price
from goldleaf.functions.text import (
    key_category,
    key_suffix,
    match_key,
    norm,
    squeeze_spaces,
    strip_prefix,
    strip_separator,
    trim_spaces,
)

__all__ = [
    "decode_gender",
    "decode_marital_status",
    "decode_product_line",
    "fill_default",
    "is_invalid_int_date",
    "key_category",
    "key_suffix",
    "map_codes",
    "match_key",
    "month_start",
    "months_between_starts",
    "norm",
    "null_future_date",
    "parse_int_date",
    "prefer_source",
    "repair_amount",
    "repair_price",
    "squeeze_spaces",
    "standardize_country",
    "standardize_gender",
    "strip_prefix",
    "strip_separator",
    "trim_spaces",
    "undecoded_values",
    "whole_years",
]
