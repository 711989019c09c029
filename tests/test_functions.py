"""Column rules on hand-made inputs, including odd values (padding, case, NULL)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf import functions as G
from goldleaf.functions.codes import map_codes

D = dt.date


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, rule, kind="string"):
    df = one_col(spark, values, kind)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_marital_status(spark):
    assert apply(spark, [" m ", "S", "x", "", None], G.decode_marital_status) == [
        "Married", "Single", "Unknown", "Unknown", "Unknown"]


def test_crm_gender_keeps_words_unknown(spark):
    assert apply(spark, ["M", " f", "Male", None], G.decode_gender) == ["Male", "Female", "Unknown", "Unknown"]


def test_product_line(spark):
    assert apply(spark, ["R ", "m", "T", "S ", "X", None], G.decode_product_line) == [
        "Road", "Mountain", "Touring", "Other Sales", "Unknown", "Unknown"]


def test_erp_gender_synonyms(spark):
    assert apply(spark, ["M", "male", " female ", "", None, "x"], G.standardize_gender) == [
        "Male", "Male", "Female", "Unknown", "Unknown", "Unknown"]


def test_country_names_and_passthrough(spark):
    assert apply(spark, [" us", "USA", "DE", "  ", None, " france ", "Österreich "], G.standardize_country) == [
        "United States", "United States", "Germany", "Unknown", "Unknown", "france", "Österreich"]


def test_trim_keeps_tabs(spark):
    assert apply(spark, ["\tA ", " B\r"], G.trim_spaces) == ["\tA", "B\r"]


def test_key_split(spark):
    df = one_col(spark, ["  AB-CD-EF-1 ", "AB-CD", "AB", None])
    got = [tuple(r) for r in df.select(G.key_suffix("v"), G.key_category("v")).collect()]
    assert got == [("EF-1", "AB_CD"), ("", "AB_CD"), ("", "AB"), (None, None)]


def test_fill_default(spark):
    assert apply(spark, [None, -5.0], lambda c: G.fill_default(c, 0.0), "double") == [0.0, -5.0]


def test_parse_int_date(spark):
    values = [20240229, 10000101, 20230230, 0, 5489, 2023011, 202301011, -2023011, None, 20251332, 19000000]
    got = apply(spark, values, G.parse_int_date, "int")
    assert got == [D(2024, 2, 29), D(1000, 1, 1)] + [None] * 9


def test_strip_prefix_any_case_never_trims(spark):
    assert apply(spark, ["NASCU1", "CU1", "NASNAS1", "NAS", " NAS1", "nasCU1", None], lambda c: G.strip_prefix(c, "NAS")) == [
        "CU1", "CU1", "NAS1", "", " NAS1", "CU1", None]


def test_strip_separator(spark):
    assert apply(spark, ["CU-0-1", None, "-"], G.strip_separator) == ["CU01", None, ""]


def test_null_future_date(spark):
    got = apply(spark, [D(2025, 1, 2), D(2025, 1, 1), D(1900, 1, 1), None],
                lambda c: G.null_future_date(c, dt.datetime(2025, 1, 1)), "date")
    assert got == [None, D(2025, 1, 1), D(1900, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("unknown", None), ("Female", None)], "a string, b string")
    got = [r[0] for r in df.select(G.prefer_source("a", "b")).collect()]
    assert got == ["Male", "Female", "Unknown", "Female"]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    assert apply(spark, ["ab  ", " Ab", None], G.match_key) == ["AB", " AB", None]


def test_whole_years(spark):
    got = apply(spark, [D(2000, 1, 1), D(2000, 1, 2), D(2024, 2, 29), None],
                lambda c: G.whole_years(c, dt.date(2025, 1, 1)), "date")
    assert got == [25, 24, 0, None]


def test_map_codes_passthrough_blank(spark):
    def rule(c):
        return map_codes(c, {"A": "Alpha"}, passthrough=True)

    assert apply(spark, [" a ", "b ", " ", None], rule) == ["Alpha", "b", "Unknown", "Unknown"]


# Raw amount, quantity, raw price -> repaired amount, repaired price.
REPAIRS = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (50, 2, 10, 20, 10),
    (20, 2, -10, 20, 10),
    (50, 2, -10, 20, 25),
    (50, 2, None, 50, 25),
    (-50, 2, None, None, 25),
    (50, 2, 0, 0, 25),
    (None, 2, -10, 20, None),
    (None, 2, None, None, None),
    (50, 0, None, 50, None),
    (50, 0, 10, 0, 10),
    (50, None, 10, 50, 10),
    (20, -2, 10, -20, 10),
    (25, 2, None, 25, 12.5),
]


@pytest.mark.parametrize("a,q,p,amount,price", REPAIRS)
def test_sales_repair(spark, a, q, p, amount, price):
    df = spark.createDataFrame(
        [(None if a is None else float(a), q, None if p is None else float(p))], "a double, q int, p double"
    )
    row = df.select(G.repair_amount("a", "q", "p"), G.repair_price("a", "q", "p")).first()
    assert row[0] == (None if amount is None else float(amount))
    assert row[1] == (None if price is None else float(price))


def _brute_int_date(v):
    text = str(v)
    if len(text) != 8:
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def test_parse_int_date_against_brute_force(spark):
    import random

    rng = random.Random(9)
    values = [rng.randint(-99999999, 999999999) for _ in range(2000)]
    values += [rng.randint(10000101, 99991231) for _ in range(4000)]
    values += [19000229, 20000229, 21000229, 20230431, 20231231, 99991231, 10000000, 99999999, 12345678]
    got = apply(spark, values, G.parse_int_date, "int")
    assert got == [_brute_int_date(v) for v in values]
