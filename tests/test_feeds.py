"""CSV feeds and delivered sales lines: typing, rejects and their reasons."""

import datetime as dt
import os

from pyspark.sql import functions as F

from goldleaf.plans.deliveries import feed_arrival_sla
from goldleaf.sources.feeds import (
    first_deliveries,
    good_sales_lines,
    parse_sales_lines,
    read_feed,
    read_lines,
    rejected_sales_lines,
)


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_feed_with_crlf_and_bad_rows(spark, scratch):
    # Made-up customer feed: CRLF endings, no final newline, one padded field,
    # one empty field, then a bad integer, a short row and a long row.
    text = (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
        "1, CU1 ,Ann,Lee,M,F,2020-01-01\r\n"
        "2,CU2,,Roe,S,M,2020-02-01\r\n"
        "x3,CU3,Bo,Li,M,M,2020-03-01\r\n"
        "4,CU4,Cy\r\n"
        "5,CU5,Di,Ng,S,F,2020-05-01,extra"
    )
    folder = os.path.join(scratch, "feed")
    write_text(folder, "cust_info.csv", text)
    good, bad = read_feed(spark, folder, "crm_customer_info")
    rows = sorted(tuple(r) for r in good.collect())
    assert rows == [
        (1, " CU1 ", "Ann", "Lee", "M", "F", dt.date(2020, 1, 1)),
        (2, "CU2", None, "Roe", "S", "M", dt.date(2020, 2, 1)),
    ]
    reasons = sorted((r["line"][:2], r["reason"]) for r in bad.collect())
    assert reasons == [("4,", "field_count"), ("5,", "field_count"), ("x3", "type")]


def test_csv_feed_length_and_code_limits(spark, scratch):
    long_name = "N" * 51
    # Made-up product feed rows: a 51-character name and an 11-character line code.
    text = (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        f"1,CO-RF-FR-R92B-58,{long_name},10,R,2020-01-01,\n"
        "2,CO-RF-FR-R92B-58,Frame,10,ABCDEFGHIJK,2020-01-01,\n"
        "3,CO-RF-FR-R92B-58,Frame,10.5,R ,2020-01-01,2019-12-31\n"
        "4,CO-RF-FR-R92B-58,Frame,ten,R,2020-01-01,\n"
        "5,CO-RF-FR-R92B-58,Frame,10,R,2020-13-01,\n"
    )
    folder = os.path.join(scratch, "prd")
    write_text(folder, "prd_info.csv", text)
    good, bad = read_feed(spark, folder, "crm_product_info")
    assert [r["product_id"] for r in good.collect()] == [3]
    assert good.first()["product_line"] == "R "
    got = sorted((r["line"][0], r["reason"]) for r in bad.collect())
    assert got == [("1", "length"), ("2", "length"), ("4", "type"), ("5", "type")]


def test_read_lines_skips_each_header(spark, scratch):
    folder = os.path.join(scratch, "two")
    write_text(folder, "a.csv", "h1,h2\na,b\n\nc,d\n")
    write_text(folder, "b.csv", "h1,h2\r\ne,f\r\n")
    assert sorted(r["line"] for r in read_lines(spark, folder).collect()) == ["a,b", "c,d", "e,f"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int, line string")


def test_sales_lines_good_and_rejected_partition_the_data(spark):
    t1, t2 = dt.datetime(2026, 1, 2, 3, 0), dt.datetime(2026, 1, 3, 4, 0)
    head = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    # Made-up delivered lines: header, good line with CR, blank line, quoted comma,
    # text in an integer field, an over-long order number, a padded and an empty field.
    rows = [
        ("f1.csv", t1, 1, head + "\r"),
        ("f1.csv", t1, 2, "SO1,AB-1,10,20251201,20251205,20251210,100,2,50\r"),
        ("f1.csv", t1, 3, "\r"),
        ("f1.csv", t1, 4, 'SO2,"AB-1,B",10,20251201,20251205,20251210,100,2,50'),
        ("f1.csv", t1, 5, "SO3,AB-1,two,20251201,20251205,20251210,100,2,50"),
        ("f1.csv", t1, 6, "SO" + "9" * 49 + ",AB-1,10,20251201,20251205,20251210,100,2,50"),
        ("f1.csv", t1, 7, " SO4 ,AB-1,,20251201,20251205,20251210,100.0,2,50"),
        ("f1.csv", t2, 1, head),
        ("f1.csv", t2, 2, "SO1,AB-1,10,20251201,20251205,20251210,100,2,50"),
    ]
    df = _lines(spark, rows)
    good = good_sales_lines(df)
    bad = rejected_sales_lines(df)
    g = sorted((r["received_at"], r["line_no"]) for r in good.collect())
    b = {(r["received_at"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert g == [(t1, 2), (t1, 7), (t2, 2)]
    assert b == {(t1, 4): "field_count", (t1, 5): "type", (t1, 6): "length"}
    padded = good.filter(F.col("line_no") == 7).first()
    assert padded["sales_order_num"] == " SO4 " and padded["sales_customer_id"] is None
    assert parse_sales_lines(df).count() == len(g) + len(b)
    first = good_sales_lines(first_deliveries(df))
    assert sorted(r["line_no"] for r in first.collect()) == [2, 7]


def _brute_int(text, bits):
    stripped = text.strip(" ")
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(stripped)
    return value if -(2 ** (bits - 1)) <= value <= 2 ** (bits - 1) - 1 else None


def test_integer_fields_parse_completely(spark):
    from pyspark.sql import types as T

    from goldleaf.sources.delimited import parse_fields

    texts = ["12", " +12 ", "-0", "1.0", "1e3", "two", "2147483647", "2147483648", "-2147483648", "-2147483649",
             "0000000000000000000000042", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
             "99999999999999999999", "1 2", "\t7", "+", "-", "٣"]
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.LongType())])
    df = spark.createDataFrame([(f"{t},{t}",) for t in texts], "line string")
    rows = parse_fields(df, F.col("line"), schema, {}).collect()
    for text, row in zip(texts, rows):
        a, b = _brute_int(text, 32), _brute_int(text, 64)
        assert (row["a"], row["b"]) == (a, b), text
        assert row["reason"] == (None if a is not None else "type"), text


def test_feed_arrival_sla(spark):
    T = dt.datetime
    rows = [
        ("sales_details_20250301_001_002.csv", T(2025, 3, 1, 6, 0, 0, 900000), 1),
        ("sales_details_20250301_001_002.csv", T(2025, 3, 1, 6, 0, 0, 900000), 2),
        ("sales_details_20250301_001_002.csv", T(2025, 3, 3), 1),
        ("sales_details_20250302_001_002.csv", T(2025, 3, 1, 23, 59, 59, 500000), 1),
        ("sales_details_20250230_x.csv", T(2025, 3, 1), 1),
        ("Sales_details_20250301_x.csv", T(2025, 3, 1), 1),
    ]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int")
    got = sorted((r.file_name, r.received_at, r.file_date, r.delay_seconds, r.redelivery) for r in feed_arrival_sla(lines).collect())
    day = dt.date(2025, 3, 1)
    assert got == [
        ("Sales_details_20250301_x.csv", T(2025, 3, 1), None, None, False),
        ("sales_details_20250230_x.csv", T(2025, 3, 1), None, None, False),
        ("sales_details_20250301_001_002.csv", T(2025, 3, 1, 6, 0, 0, 900000), day, 21600, False),
        ("sales_details_20250301_001_002.csv", T(2025, 3, 3), day, 172800, True),
        ("sales_details_20250302_001_002.csv", T(2025, 3, 1, 23, 59, 59, 500000), dt.date(2025, 3, 2), -1, False),
    ]
