"""Predictive jobs on the star schema, with Spark ML.

* :func:`customer_segments_kmeans`: k-means segments on recency, frequency
  and monetary value (log-scaled and standardized).
* :func:`churn_prediction`: probability that a customer places no order in
  the window before ``as_of``, from gradient-boosted trees trained on the
  history before that window.
* :func:`product_recommendations`: implicit-feedback ALS; the top products
  each customer has not bought yet.
* :func:`monthly_demand_forecast`: units per category for the next months
  from a least-squares trend times a month-of-year seasonal index.

Features are built with DataFrame aggregations (map-side combined per
customer or category); model fitting and scoring run in Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import month_start, months_between_starts, whole_years
from goldleaf.functions.dates import as_timestamp
from goldleaf.operators.keys import surrogate_key
from goldleaf.operators.unseen import best_unseen
from goldleaf.plans.context import open_star
from goldleaf.session import stored
from goldleaf.plans.gold import Star
from goldleaf.plans.reports import customer_order_summary

SEED = 7


# ---------------------------------------------------------------------------
# Segments


def customer_segments_kmeans(star: Star, as_of=None, k: int = 4) -> DataFrame:
    """Segment per customer with an order date; segment ids are 0..k-1."""
    day = as_timestamp(as_of).date()
    rfm = (
        customer_order_summary(star)
        .filter(F.col("last_order_date").isNotNull())
        .select(
            "customer_id",
            F.datediff(F.lit(day), F.col("last_order_date")).cast("int").alias("recency_days"),
            F.col("orders").alias("frequency"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("monetary"),
        )
    )
    features = rfm.select(
        "*",
        F.col("recency_days").cast("double").alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("__m"),
    )
    workflow = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = workflow.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"
    )


def customer_segments_kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`customer_segments_kmeans` over the raw tables in ``root``."""
    return customer_segments_kmeans(open_star(spark, root))


# ---------------------------------------------------------------------------
# Churn

CHURN_FEATURES = [
    "recency_days",
    "tenure_days",
    "orders",
    "lines",
    "revenue",
    "orders_90",
    "orders_365",
    "active_months",
    "avg_order_value",
    "age",
]
# Order lines that one task of the churn features takes, roughly.
TASK_LINES = 2_000_000


def churn_frame(star: Star, as_of=None, window_days: int = 180) -> DataFrame:
    """Population, features (history before the cutoff only) and label per customer."""
    day = as_timestamp(as_of).date()
    cutoff = day - dt.timedelta(days=window_days)
    rows = star.facts(customer_cols=["birthdate"]).filter(
        F.col("c_customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    rows = rows.withColumn("customer_id", F.col("c_customer_id"))
    d = F.col("order_date")
    # An order is counted by its newest line before the cutoff, so no count of distinct orders copies every line. The lines are
    # dealt to tasks of about equal size, whatever the size of the table.
    tasks = max(1, -(-star.silver.sales.count() // TASK_LINES))
    lines = rows.filter(d < F.lit(day)).withColumn("__late", d >= F.lit(cutoff)).repartition(tasks, "customer_id", "order_number")
    newest = F.row_number().over(Window.partitionBy("customer_id", "order_number", "__late").orderBy(d.desc())) == 1
    lines = lines.withColumn("__ordered", F.when(newest & F.col("order_number").isNotNull(), d))

    def orders_since(days: int):
        return F.count(F.when(F.col("__ordered") >= F.lit(cutoff - dt.timedelta(days=days)), 1))

    monthly = lines.groupBy("customer_id", "__late", month_start(d).alias("__month")).agg(
        F.min(d).alias("first"),
        F.max(d).alias("last"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
        F.count("__ordered").alias("orders"),
        orders_since(90).alias("orders_90"),
        orders_since(365).alias("orders_365"),
        F.min("c_birthdate").alias("birthdate"),
    )

    def before(name: str):
        return F.when(~F.col("__late"), F.col(name))

    feats = monthly.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.max(before("last"))).cast("double").alias("recency_days"),
        F.datediff(F.lit(cutoff), F.min(before("first"))).cast("double").alias("tenure_days"),
        *(F.sum(before(c)).cast("double").alias(c) for c in ("orders", "lines", "orders_90", "orders_365")),
        F.coalesce(F.sum(before("revenue")), F.lit(0.0)).alias("revenue"),
        F.count(before("__month")).cast("double").alias("active_months"),
        F.coalesce(whole_years(F.min("birthdate"), cutoff), F.lit(-1)).cast("double").alias("age"),
        F.when(F.max("__late"), 0.0).otherwise(1.0).alias("label"),
    ).withColumn("avg_order_value", F.col("revenue") / F.greatest(F.col("orders"), F.lit(1.0)))
    return feats.filter(F.col("active_months") > 0).select("customer_id", *CHURN_FEATURES, "label")


def churn_prediction(star: Star, as_of=None, window_days: int = 180) -> DataFrame:
    """Probability per customer of no order in the ``window_days`` before ``as_of``."""
    # Training reads the customers several times, and scoring once more.
    frame = stored(churn_frame(star, as_of, window_days), "churn")
    workflow = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=SEED),
        ]
    )
    scored = workflow.fit(frame).transform(frame)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`churn_prediction` over the raw tables in ``root``."""
    return churn_prediction(open_star(spark, root))


# ---------------------------------------------------------------------------
# Recommendations


def purchases(star: Star) -> DataFrame:
    """(customer_id, product_number, strength = fact rows) for rows with both dimensions."""
    facts = star.facts().filter(F.col("c_customer_id").isNotNull() & F.col("p_product_number").isNotNull())
    return facts.groupBy(
        F.col("c_customer_id").alias("customer_id"), F.col("p_product_number").alias("product_number")
    ).agg(F.count(F.lit(1)).cast("float").alias("strength"))


def recommend(bought: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` unbought products per customer from implicit-feedback ALS.

    ``bought`` has customer_id, product_number and strength. Customers and
    products are numbered 1..N with the distributed surrogate keys (ALS
    needs int ids).
    """
    bought = stored(bought, "purchases")
    users = surrogate_key(bought.select("customer_id").distinct(), ["customer_id"], "user")
    items = surrogate_key(bought.select("product_number").distinct(), ["product_number"], "item")
    ratings = stored(
        bought.join(users, "customer_id")
        .join(items, "product_number")
        .select(F.col("user").cast("int"), F.col("item").cast("int"), "strength"),
        "ratings",
    )
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="strength",
        implicitPrefs=True,
        rank=16,
        maxIter=10,
        regParam=0.05,
        alpha=10.0,
        coldStartStrategy="drop",
        seed=SEED,
    )
    model = als.fit(ratings)
    unseen = best_unseen(model.userFactors, model.itemFactors, ratings, k)
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    top = unseen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(users, "user").join(items, "item").select(
        "customer_id", "product_number", "score", F.col("rank").cast("int")
    )


def product_recommendations(star: Star, k: int = 5) -> DataFrame:
    """Top ``k`` products per customer among those the customer has not bought."""
    return recommend(purchases(star), k)


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`product_recommendations` over the raw tables in ``root``."""
    return product_recommendations(open_star(spark, root))


# ---------------------------------------------------------------------------
# Demand forecast


def monthly_units(star: Star) -> DataFrame:
    """Units per (category, month) over fact rows with an order date; missing months are 0."""
    facts = star.facts(product_cols=["category"]).filter(F.col("order_date").isNotNull())
    monthly = facts.groupBy(F.col("p_category").alias("category"), month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")
    )
    # One small table feeds the calendar, the trend and the season.
    monthly = stored(monthly, "months")
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if span["lo"] is None:
        return monthly
    calendar = monthly.select(F.col("category").alias("__c")).distinct().select(
        "__c",
        F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 MONTH"))).alias("__m"),
    )
    cond = F.col("__c").eqNullSafe(F.col("category")) & (F.col("__m") == F.col("month"))
    full = calendar.join(monthly, cond, "left")
    return full.select(
        F.col("__c").alias("category"), F.col("__m").alias("month"), F.coalesce(F.col("units"), F.lit(0.0)).alias("units")
    )


def forecast_units(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months past the last month of ``history`` (category, month, units).

    Per category: a least-squares line over the month index, times the mean
    ratio of actual to trend for the calendar month (normalized to average
    1); negative forecasts are cut to 0.
    """
    start = history.agg(F.min("month")).first()[0]
    last = history.agg(F.max("month")).first()[0]
    if start is None:
        return history.sparkSession.createDataFrame(
            [], "category string, month date, forecast_units double, trend_units double, seasonal_index double"
        )
    t = months_between_starts(F.col("month"), F.lit(start)).cast("double")
    h = history.withColumn("t", t)
    fit = h.groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("units")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    ).select(F.col("category").alias("__c"), "slope", "intercept")
    trended = h.join(fit, h["category"].eqNullSafe(fit["__c"])).withColumn(
        "trend", F.col("intercept") + F.col("slope") * F.col("t")
    )
    ratios = trended.filter(F.col("trend") > 0).groupBy("category", F.month("month").alias("moy")).agg(
        F.avg(F.col("units") / F.col("trend")).alias("ratio")
    )
    norm = Window.partitionBy("category")
    seasonal = ratios.withColumn("seasonal_index", F.col("ratio") / F.avg("ratio").over(norm)).select(
        F.col("category").alias("__sc"), "moy", "seasonal_index"
    )
    future = fit.select(
        F.col("__c").alias("category"),
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("month", F.add_months(F.lit(last), F.col("step")))
    future = future.withColumn("t", months_between_starts(F.col("month"), F.lit(start)).cast("double")).withColumn(
        "trend_units", F.col("intercept") + F.col("slope") * F.col("t")
    )
    joined = future.join(
        seasonal,
        future["category"].eqNullSafe(seasonal["__sc"]) & (F.month(future["month"]) == seasonal["moy"]),
        "left",
    ).withColumn("seasonal_index", F.coalesce(F.col("seasonal_index"), F.lit(1.0)))
    return joined.select(
        "category",
        "month",
        F.greatest(F.col("trend_units") * F.col("seasonal_index"), F.lit(0.0)).alias("forecast_units"),
        "trend_units",
        "seasonal_index",
    )


def monthly_demand_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Units per category for the ``horizon`` months after the last month with sales."""
    return forecast_units(monthly_units(star), horizon)


def monthly_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`monthly_demand_forecast` over the raw tables in ``root``."""
    return monthly_demand_forecast(open_star(spark, root))


# ---------------------------------------------------------------------------
# Lifetime value


def customer_lifetime_value(star: Star, as_of=None, horizon_days: int = 365) -> DataFrame:
    """Expected revenue per customer over the next ``horizon_days``.

    A buy-till-you-die style estimate from each customer's own history
    before ``as_of``: the order rate over the customer's tenure, times the
    chance the customer is still active (decaying with the days since the
    last order, relative to the customer's usual gap between orders), times
    the average order value. Tenure and the usual gap are at least 30 days.
    """
    day = as_timestamp(as_of).date()
    rows = star.facts().filter(
        F.col("c_customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") < F.lit(day))
    )
    per = rows.groupBy(F.col("c_customer_id").alias("customer_id")).agg(
        F.countDistinct("order_number").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("revenue"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"),
    )
    tenure = F.greatest(F.datediff(F.lit(day), F.col("__first")).cast("double"), F.lit(30.0))
    recency = F.datediff(F.lit(day), F.col("__last")).cast("double")
    gap = F.greatest(tenure / F.col("orders"), F.lit(30.0))
    activity = F.exp(-recency / gap)
    rate = F.col("orders") / tenure
    expected_orders = rate * F.lit(float(horizon_days)) * activity
    avg_value = F.col("revenue") / F.col("orders")
    return per.select(
        "customer_id",
        "orders",
        avg_value.alias("avg_order_value"),
        (rate * 365.0).alias("orders_per_year"),
        activity.alias("activity"),
        expected_orders.alias("expected_orders"),
        (expected_orders * avg_value).alias("lifetime_value"),
    )


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`customer_lifetime_value` over the raw tables in ``root``."""
    return customer_lifetime_value(open_star(spark, root))
