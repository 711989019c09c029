"""Delivered daily sales files: typed good lines and the quarantine of bad ones.

The files arrive as text lines (``sales_feed_lines``: file name, arrival
time, line number, text). Parsing is a projection over those rows, so it
runs in the scan tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.dates import parse_int_date
from goldleaf.session import stored
from goldleaf.sources.feeds import good_sales_lines, rejected_sales_lines
from goldleaf.sources.tables import read_table

FEED_LINES = "sales_feed_lines"


def _arrival_as_timestamp(df: DataFrame) -> DataFrame:
    """Report arrival times as session-time-zone timestamps."""
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def read_sales_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Good lines of every delivery, typed to the raw sales schema."""
    return _arrival_as_timestamp(good_sales_lines(read_table(spark, root, FEED_LINES)))


def feed_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores every non-header, non-empty line that does not fit, with its reason, in a quarantine table and reads it."""
    return stored(_arrival_as_timestamp(rejected_sales_lines(read_table(spark, root, FEED_LINES))), "sales-quarantine")


def file_date(file_name: Column) -> Column:
    """The day that a sales file's name gives; NULL for a name without a valid date."""
    digits = F.regexp_extract(file_name, r"^sales_details_(\d{8})_", 1)
    return F.when(digits != "", parse_int_date(F.when(digits != "", digits).cast("int")))


def feed_arrival_sla(lines: DataFrame) -> DataFrame:
    """Per delivery, its delay against the date in the file name and whether the file had come before.

    Lines are reduced to one row per delivery before any other step. A name
    without a valid date has no delay.
    """
    deliveries = lines.select("file_name", "received_at").distinct()
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    # Both are wall-clock times, so no time zone takes part.
    midnight, arrival = F.col("file_date").cast("timestamp_ntz"), F.col("received_at").cast("timestamp_ntz")
    delay = F.floor(F.timestamp_diff("MICROSECOND", midnight, arrival) / 1_000_000)
    return deliveries.withColumn("file_date", file_date(F.col("file_name"))).select(
        "file_name", "received_at", "file_date", delay.cast("bigint").alias("delay_seconds"), (F.col("received_at") > first).alias("redelivery")
    )


def feed_arrival_sla_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`feed_arrival_sla` over the delivered files in ``root``."""
    return _arrival_as_timestamp(feed_arrival_sla(read_table(spark, root, FEED_LINES)))
