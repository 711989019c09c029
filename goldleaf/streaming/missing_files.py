"""Alarms for daily sales files that did not arrive in time.

A stream over the folder of deliveries notes when the first file of each day came. A day is overdue once some other file
arrives after its due time. Then the day gets one alarm, which later files don't take back.

Both tables that the stream keeps bear a repeated micro-batch: arrivals only count by their earliest and latest time, and
days that have an alarm get no other. So a stream that was stopped at any point goes on without losing or doubling one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldleaf.plans.deliveries import file_date
from goldleaf.sources.warehouse import Warehouse
from goldleaf.streaming.sales_feed import LINE_SCHEMA

ARRIVALS = "sales_file_arrivals"
ARRIVALS_SCHEMA = "file_date date, first_at timestamp_ntz, last_at timestamp_ntz"
ALARMS = "missing_sales_files"
ALARMS_SCHEMA = "expected_date date, due_at timestamp_ntz"
# Hours after the start of a day within which its file has to come.
HOURS = 30


def arrivals_by_day(lines: DataFrame) -> DataFrame:
    """Earliest and latest arrival of the files of each day; files without a date in their name form a row of their own."""
    return lines.groupBy(file_date(F.col("file_name")).alias("file_date")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def overdue_days(arrivals: DataFrame, hours: int = HOURS) -> DataFrame:
    """Days from the first file's day on whose due time has passed without a file of that day.

    The clock is the latest arrival of any file. A file that comes at the due time itself is in time.
    """
    start = F.col("expected_date").cast("timestamp_ntz")
    span = arrivals.agg(F.min("file_date").alias("first_day"), F.max("last_at").alias("now"))
    # A file may be dated after its arrival; then no day is due yet.
    days = F.when(F.col("first_day") <= F.col("now").cast("date"), F.sequence("first_day", F.col("now").cast("date")))
    due = span.select("now", F.explode(days).alias("expected_date")).withColumn("due_at", start + F.make_dt_interval(hours=F.lit(hours)))
    came = arrivals.filter("file_date IS NOT NULL").groupBy("file_date").agg(F.min("first_at").alias("first_at"))
    late = F.col("first_at").isNull() | (F.col("first_at") > F.col("due_at"))
    return due.filter("now > due_at").join(came, F.col("expected_date") == F.col("file_date"), "left").filter(late).select("expected_date", "due_at")


def raised_alarms(warehouse: Warehouse) -> DataFrame:
    """Every alarm raised so far: the day and when its file was due."""
    return warehouse.ops(ALARMS, ALARMS_SCHEMA)


def note_arrivals(warehouse: Warehouse, lines: DataFrame, hours: int = HOURS) -> None:
    """Take delivered lines into account and raise the alarms that are due by them."""
    warehouse.append_ops(ARRIVALS, arrivals_by_day(lines).coalesce(1))
    overdue = overdue_days(warehouse.ops(ARRIVALS, ARRIVALS_SCHEMA), hours)
    # One file holds all new alarms, so they are stored together or not at all.
    warehouse.append_ops(ALARMS, overdue.join(raised_alarms(warehouse), "expected_date", "left_anti").coalesce(1))


def watch_sales_files(
    warehouse: Warehouse, deliveries: str, checkpoint: str, hours: int = HOURS, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the watch over the folder ``deliveries``, whose files arrive in the order of ``received_at``.

    With ``available_now`` it takes every delivery present and stops.
    """
    warehouse.append_ops(ALARMS, warehouse.spark.createDataFrame([], ALARMS_SCHEMA))
    source = warehouse.spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    writer = source.parquet(deliveries).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: note_arrivals(warehouse, batch, hours))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
