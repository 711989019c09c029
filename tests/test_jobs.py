"""Jobs without a single right answer in SQL: checked against brute force or their stated bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import checks, deliveries, models, reports
from goldleaf.plans.context import open_silver, open_star
from helpers import RAW_TABLES, duck


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_approx_distinct_customers_within_five_percent(spark, odd, warehouse_sql):
    got = {r["product_number"]: (r["lines"], r["approx_customers"]) for r in reports.approx_distinct_customers_by_product_job(spark, odd).collect()}
    exact = warehouse_sql(odd).execute(
        """SELECT upper(trim(sales_product_key, ' ')), count(*), count(DISTINCT sales_customer_id) FROM silver_sales
              WHERE sales_product_key IS NOT NULL AND sales_customer_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for product, lines, distinct in exact:
        g_lines, approx = got[product]
        assert g_lines == lines
        assert abs(approx - distinct) <= 0.05 * distinct


def test_approx_quantiles_rank_error(spark, odd):
    got = reports.approx_amount_quantiles_by_category_job(spark, odd).collect()
    star = open_star(spark, odd)
    amounts = star.facts(product_cols=["category"]).filter(F.col("sales_amount").isNotNull())
    by_cat = {}
    for r in amounts.select("p_category", "sales_amount").collect():
        by_cat.setdefault(r[0], []).append(r[1])
    assert {r["category"] for r in got} == set(by_cat)
    for r in got:
        values = by_cat[r["category"]]
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_approx_top_products_bounds(spark, odd, warehouse_sql):
    got = {r["product_number"]: r["approx_lines"] for r in reports.approx_top_products_job(spark, odd).collect()}
    counts = warehouse_sql(odd).execute(
        """SELECT upper(trim(sales_product_key, ' ')), count(*) FROM silver_sales
              WHERE sales_product_key IS NOT NULL GROUP BY 1"""
    ).fetchall()
    n = sum(c for _, c in counts)
    for product, c in counts:
        if c > 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
        if product in got:
            assert abs(got[product] - c) <= 0.001 * n


def test_customer_key_conflicts(spark, odd):
    got = {r["customer_id"]: (list(r["numbers"]), r["rows"]) for r in checks.customer_key_conflicts_job(spark, odd).collect()}
    rows = duck(odd, RAW_TABLES).execute(
        "SELECT customer_id, trim(customer_key, ' ') FROM crm_customer_info WHERE customer_id IS NOT NULL AND customer_key IS NOT NULL"
    ).fetchall()
    numbers, counts = {}, {}
    for cid, number in rows:
        numbers.setdefault(cid, set()).add(number)
        counts[cid] = counts.get(cid, 0) + 1
    expected = {cid: (sorted(ns), counts[cid]) for cid, ns in numbers.items() if len(ns) > 1}
    assert got == expected


def test_bronze_column_profile(spark, odd):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in checks.bronze_column_profile_job(spark, odd).collect()}
    con = duck(odd, RAW_TABLES)
    for table in RAW_TABLES[:-1]:
        described = con.execute(f"DESCRIBE {table}").fetchall()
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for name, kind, *_ in described:
            is_text = kind == "VARCHAR"
            lengths = "min(length({0})), max(length({0}))".format(name) if is_text else "NULL, NULL"
            nulls, distinct, lo, hi = con.execute(
                f"SELECT count(*) - count({name}), count(DISTINCT {name}), {lengths} FROM {table}"
            ).fetchall()[0]
            assert got[(table, name)] == (total, nulls, distinct, lo, hi)


def test_sales_feed_lines_split_into_good_and_rejected(spark, odd):
    good = deliveries.read_sales_feed_job(spark, odd)
    bad = deliveries.feed_rejects_job(spark, odd)
    keys = ["file_name", "received_at", "line_no"]
    lines = spark.read.parquet(f"{odd}/sales_feed_lines.parquet")
    data = lines.filter((F.col("line_no") != 1) & (F.regexp_replace("line", r"\r\z", "") != ""))
    assert good.select(keys).unionAll(bad.select(keys)).exceptAll(data.select(keys)).count() == 0
    assert data.select(keys).exceptAll(good.select(keys).unionAll(bad.select(keys))).count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"field_count", "type", "length"}


def test_customer_segments_assign_nearest_center(spark, data_dir):
    seg = models.customer_segments_kmeans_job(spark, f"{data_dir}/sf0.001").toPandas()
    assert seg["segment"].between(0, 3).all()
    assert seg["customer_id"].is_unique
    # Customers in one segment are closer to their own segment's mean than a
    # random customer is, on average, in scaled feature space.
    feats = seg[["recency_days", "frequency", "monetary"]].astype(float)
    feats["frequency"] = feats["frequency"].map(math.log1p)
    feats["monetary"] = feats["monetary"].clip(lower=0).map(math.log1p)
    z = (feats - feats.mean()) / feats.std()
    centers = z.groupby(seg["segment"]).mean()
    within = sum(((z.loc[i] - centers.loc[s]) ** 2).sum() for i, s in seg["segment"].items())
    total = ((z - z.mean()) ** 2).sum().sum()
    assert within < 0.7 * total


def test_churn_auc(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = f"{data_dir}/sf0.01"
    star = open_star(spark, root)
    scored = models.churn_prediction(star)
    labels = models.churn_frame(star).select("customer_id", "label")
    joined = scored.join(labels, "customer_id")
    assert joined.count() == labels.count() == scored.count()
    assert joined.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_churn_features_count_orders_without_copying_lines(spark, monkeypatch):
    from types import SimpleNamespace

    monkeypatch.setattr(models, "TASK_LINES", 4)
    d = dt.date
    lines = spark.createDataFrame(
        [
            # Order A has lines in two months, of which only the later is in the last 90 days before the cutoff.
            (1, "A", d(2024, 3, 30), 10.0), (1, "A", d(2024, 4, 10), 5.0), (1, "A", d(2024, 4, 10), None),
            (1, "B", d(2023, 4, 2), 20.0), (1, None, d(2024, 4, 3), 1.0),
            # Order C continues after the cutoff; customer 3 only starts there.
            (2, "C", d(2024, 7, 1), 7.0), (2, "C", d(2024, 7, 6), 7.0), (3, "D", d(2024, 8, 1), 7.0),
            (1, "E", d(2025, 2, 1), 9.0), (None, "F", d(2024, 1, 1), 9.0), (2, "G", None, 9.0),
        ],
        "c_customer_id long, order_number string, order_date date, sales_amount double",
    ).withColumn("c_birthdate", F.lit(d(1990, 7, 6)))
    star = SimpleNamespace(silver=SimpleNamespace(sales=lines), facts=lambda customer_cols: lines)
    frame = models.churn_frame(star, "2025-01-01")  # the cutoff is 2024-07-05
    # recency, tenure, orders, lines, revenue, orders of 90 and 365 days, months, order value, age, label
    assert sorted(tuple(r) for r in frame.select("customer_id", *models.CHURN_FEATURES, "label").collect()) == [
        (1, 86.0, 460.0, 2.0, 5.0, 36.0, 1.0, 1.0, 3.0, 18.0, 33.0, 1.0),
        (2, 4.0, 4.0, 1.0, 1.0, 7.0, 1.0, 1.0, 1.0, 7.0, 33.0, 0.0),
    ]
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "hashpartitioning(customer_id" in plan and ", 3), REPARTITION_BY_NUM" in plan


def test_recommendations_are_unbought_and_ranked(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    recs = models.product_recommendations_job(spark, root)
    star = open_star(spark, root)
    bought = (
        star.facts()
        .filter(F.col("c_customer_id").isNotNull() & F.col("p_product_number").isNotNull())
        .select(F.col("c_customer_id").alias("customer_id"), F.col("p_product_number").alias("product_number"))
        .distinct()
    )
    assert recs.join(bought, ["customer_id", "product_number"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per.filter((F.col("m") != F.col("n")) | (F.col("n") > 5)).count() == 0


def test_forecast_matches_direct_formula(spark, data_dir):
    import numpy as np

    star = open_star(spark, f"{data_dir}/sf0.001")
    history = models.monthly_units(star).toPandas()
    got = models.forecast_units(spark.createDataFrame(history, "category string, month date, units double"), 3).toPandas()
    start = history["month"].min()
    last = history["month"].max()
    for category, part in history.groupby(history["category"].fillna("<none>")):
        t = np.array([(m.year - start.year) * 12 + m.month - start.month for m in part["month"]], dtype=float)
        y = part["units"].to_numpy()
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        trend = intercept + slope * t
        ratios = {}
        for m, yy, tr in zip(part["month"], y, trend):
            if tr > 0:
                ratios.setdefault(m.month, []).append(yy / tr)
        means = {k: np.mean(v) for k, v in ratios.items()}
        norm = np.mean(list(means.values())) if means else 1.0
        rows = got[got["category"].fillna("<none>") == category].sort_values("month")
        assert len(rows) == 3
        for step, (_, r) in enumerate(rows.iterrows(), start=1):
            month = (last.month - 1 + step) % 12 + 1
            tt = (last.year - start.year) * 12 + last.month - start.month + step
            expected = max(0.0, (intercept + slope * tt) * (means.get(month, norm) / norm if means else 1.0))
            assert r["forecast_units"] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_silver_snapshot_counts(spark, odd):
    silver = open_silver(spark, odd)
    raw = duck(odd, RAW_TABLES)
    assert silver.sales.count() == raw.execute("SELECT count(*) FROM crm_sales_details").fetchall()[0][0]
    assert silver.customers.count() == raw.execute(
        "SELECT count(DISTINCT customer_id) FROM crm_customer_info"
    ).fetchall()[0][0]


def test_recommendations_find_held_out_purchases(spark, data_dir):
    """Hide one product of each customer with three or more; ALS must find far more of them than chance."""
    from pyspark.sql import Window

    star = open_star(spark, f"{data_dir}/sf0.01")
    bought = models.purchases(star)
    per = Window.partitionBy("customer_id").orderBy(F.xxhash64("product_number"))
    ranked = bought.withColumn("__i", F.row_number().over(per)).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    )
    held = ranked.filter((F.col("__n") >= 3) & (F.col("__i") == 1)).select("customer_id", "product_number")
    train = ranked.join(held, ["customer_id", "product_number"], "left_anti").drop("__i", "__n")
    k = 10
    recs = models.recommend(train, k)
    hits = recs.join(held, ["customer_id", "product_number"]).count()
    customers = held.count()
    products = bought.select("product_number").distinct().count()
    chance = customers * k / products
    assert hits >= 2 * chance


def test_lifetime_value_matches_direct_formula(spark, data_dir):
    import datetime as dt

    star = open_star(spark, f"{data_dir}/sf0.001")
    got = {r["customer_id"]: r for r in models.customer_lifetime_value(star).collect()}
    day = dt.date(2026, 1, 1)
    facts = (
        star.facts()
        .filter(F.col("c_customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("c_customer_id", "order_number", "order_date", "sales_amount")
        .toPandas()
    )
    facts = facts[facts["order_date"] < day]
    assert set(got) == set(facts["c_customer_id"])
    for cid, part in facts.groupby("c_customer_id"):
        orders = part["order_number"].nunique()
        revenue = part["sales_amount"].fillna(0).sum()
        tenure = max((day - part["order_date"].min()).days, 30)
        recency = (day - part["order_date"].max()).days
        gap = max(tenure / orders, 30)
        activity = math.exp(-recency / gap)
        expected = orders / tenure * 365 * activity
        row = got[cid]
        assert row["orders"] == orders
        assert row["activity"] == pytest.approx(activity, rel=1e-9)
        assert row["lifetime_value"] == pytest.approx(expected * revenue / orders, rel=1e-9, abs=1e-9)
