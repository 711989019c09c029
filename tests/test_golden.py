"""Best records of parties against a plain version that goes through the rows of each party."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from goldleaf.plans.golden import golden_customers, golden_customers_job
from goldleaf.plans.identity import customer_identity_clusters
from goldleaf.plans.silver import silver_demographics, silver_locations
from goldleaf.sources.schemas import BRONZE
from goldleaf.sources.tables import read_table


def known(value):
    return 2 if value in (None, "") else 1 if value == "Unknown" else 0


def pick(ranked):
    """The best of (value, order) pairs; an order of None comes last."""
    value = min(ranked, key=lambda r: (known(r[0]), r[1] is None, r[1] or 0, str(r[0])), default=(None,))[0]
    return value if known(value) < 2 else None


def expected(customers, demographics, locations):
    party = {r.customer_id: r.cluster_id for r in customer_identity_clusters(customers).collect()}
    key = lambda text: None if text is None else text.rstrip(" ").upper()
    decode = lambda code, words: words.get((code or "").strip(" ").upper(), "Unknown")
    records, births, genders, countries = defaultdict(list), defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for r in customers.filter("customer_id IS NOT NULL").collect():
        records[party[r.customer_id]].append(r)
    for r in silver_demographics(demographics).collect():
        births[key(r.cid)][r.bdate] += 1
        genders[key(r.cid)][r.gen] += 1
    for r in silver_locations(locations).collect():
        countries[key(r.cid)][r.cntry] += 1
    out = set()
    for number, rows in records.items():
        trim = lambda text: None if text is None else text.strip(" ")
        newest = lambda value: pick([(value(r), r.customer_create_date and -r.customer_create_date.toordinal()) for r in rows])
        keys = {key(trim(r.customer_key)) for r in rows} - {None}
        commonest = lambda counts: pick([(v, -n) for v, n in sum((counts[k] for k in keys), Counter()).items()])
        gender = newest(lambda r: decode(r.customer_gender, {"M": "Male", "F": "Female"}))
        if gender == "Unknown":
            gender = commonest(genders) or gender
        out.add((
            number, tuple(sorted({r.customer_id for r in rows})), newest(lambda r: trim(r.customer_key)), newest(lambda r: trim(r.customer_firstname)),
            newest(lambda r: trim(r.customer_lastname)), newest(lambda r: decode(r.customer_marital_status, {"M": "Married", "S": "Single"})),
            gender, commonest(births), commonest(countries),
        ))
    return out


def found(frame):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return set(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_raw_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    tables = [read_table(spark, root, t) for t in ("crm_customer_info", "erp_cust_az12", "erp_loc_a101")]
    assert found(golden_customers_job(spark, root)) == expected(*tables)


def test_every_rule(spark):
    # Made-up customers: 1 and 3 share a number; 5 has an empty one; the row without an id belongs to nobody.
    crm = [
        (1, "CU1", "Ann", "", "S", "x", "2020-01-01"), (3, " cu1 ", " Anna ", None, "M", None, None), (3, "CU2", None, "Lee", "x", "n/a", "2021-05-05"),
        (5, "", "Bo", "Unknown", None, "F", None), (5, "", "Al", "Unknown", None, "M", None), (None, "CU1", "Zed", "Zed", "M", "M", "2025-01-01"),
    ]
    customers = spark.createDataFrame(crm, "id bigint, k string, f string, l string, m string, g string, d string").toDF(*BRONZE["crm_customer_info"].names)
    customers = customers.withColumn("customer_create_date", F.col("customer_create_date").cast("date"))
    people = [("NASCU1", "1990-02-02", "M"), ("cu2 ", "1980-01-01", "F"), ("CU2", "2999-01-01", "F"), ("CU9", "1970-01-01", "M"), (None, "1971-01-01", "M")]
    demographics = spark.createDataFrame(people, "cid string, bdate string, gen string").withColumn("bdate", F.col("bdate").cast("date"))
    locations = spark.createDataFrame([("CU-1", " "), ("CU-1", None), ("C-U-2", "DE")], "cid string, cntry string")
    result = found(golden_customers(customers, demographics, locations))
    assert result == expected(customers, demographics, locations)
    assert {r[:7] + (str(r[7]), r[8]) for r in result} == {
        (1, (1, 3), "CU2", "Ann", "Lee", "Single", "Female", "1980-01-01", "Germany"),
        (5, (5,), None, "Al", "Unknown", "Unknown", "Female", "None", None),
    }
    assert found(golden_customers(customers.limit(0), demographics, locations)) == set()
