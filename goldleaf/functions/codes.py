"""Code decoders: raw source codes to business words.

All decoders are one function, :func:`map_codes`, configured with a mapping.
The mappings below are the warehouse's code lists; they must stay exactly
as written because reports group on the words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions._cols import as_col
from goldleaf.functions.text import norm

UNKNOWN = "Unknown"

# CRM marital status codes (upper-cased, trimmed) and their meaning.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes (upper-cased, trimmed); the word MALE is not a CRM code.
CRM_GENDER = {"M": "Male", "F": "Female"}

# CRM product line codes (upper-cased, trimmed).
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Other Sales"}

# ERP gender synonyms (upper-cased, trimmed).
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# ERP country codes (upper-cased, trimmed) written as country names.
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}


def map_codes(
    c,
    mapping: Mapping[str, str],
    default: str | None = UNKNOWN,
    passthrough: bool = False,
) -> Column:
    """Decode ``c`` through ``mapping`` after trimming spaces and upper-casing.

    Values not in the mapping give ``default``; with ``passthrough`` they give
    the space-trimmed value unchanged instead, and only blank or NULL values
    give ``default``.
    """
    col = as_col(c)
    key = norm(col)
    by_word: dict[str, list[str]] = {}
    for code, word in mapping.items():
        by_word.setdefault(word, []).append(code)
    expr = None
    for word, codes in by_word.items():
        cond = key.isin(*codes) if len(codes) > 1 else key == codes[0]
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    if passthrough:
        expr = expr.when(key.isNull() | (key == ""), F.lit(default)).otherwise(F.trim(col))
    else:
        expr = expr.otherwise(F.lit(default))
    return expr


def decode_marital_status(c) -> Column:
    """M gives Married, S gives Single, anything else Unknown."""
    return map_codes(c, MARITAL_STATUS)


def decode_gender(c) -> Column:
    """M gives Male, F gives Female, anything else (also the word Male) Unknown."""
    return map_codes(c, CRM_GENDER)


def decode_product_line(c) -> Column:
    """R Road, M Mountain, T Touring, S Other Sales, anything else Unknown."""
    return map_codes(c, PRODUCT_LINE)


def standardize_gender(c) -> Column:
    """M or MALE gives Male, F or FEMALE gives Female, anything else Unknown."""
    return map_codes(c, ERP_GENDER)


def standardize_country(c) -> Column:
    """US or USA gives United States, DE gives Germany, blank Unknown, other values trimmed as typed."""
    return map_codes(c, COUNTRY_CODES, passthrough=True)


def prefer_source(primary, fallback) -> Column:
    """Primary value unless it is Unknown (any case); then the fallback, or Unknown."""
    p = as_col(primary)
    return F.when(F.lower(p) == UNKNOWN.lower(), F.coalesce(as_col(fallback), F.lit(UNKNOWN))).otherwise(p)


def undecoded_values(c, accepted: Sequence[str]) -> Column:
    """True for present, non-blank values that a decoder would turn into Unknown."""
    key = norm(c)
    return key.isNotNull() & (key != "") & ~key.isin(*accepted)
