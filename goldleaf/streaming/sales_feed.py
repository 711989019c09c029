"""Streaming ingestion of delivered daily sales files.

Deliveries land in a folder as Parquet files of text lines (file name, arrival
time, line number, line). One stream picks up new files, oldest first, and
carries each micro-batch through the warehouse: good lines to the bronze and
silver order lines, rejected lines with their reason to a quarantine table, and
the batch's totals to the revenue per day.

Of a file delivered several times the first delivery counts, however much later
the others come; the warehouse keeps the list of files. Every table takes a
micro-batch once, under a name made from the checkpoint and the batch number.
So a stream that was stopped at any point goes on without losing or repeating a
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldleaf.operators.joins import fits_broadcast
from goldleaf.plans.sales_files import QUARANTINE, SALES
from goldleaf.plans.silver import clean_sales_columns, load_stamp
from goldleaf.sources.feeds import DELIVERY, parse_sales_lines
from goldleaf.sources.schemas import BRONZE, SILVER
from goldleaf.sources.warehouse import Warehouse

LINE_SCHEMA = "file_name string, received_at timestamp_ntz, line_no int, line string"
FILES = "streamed_files"
FILES_SCHEMA = "file_name string, received_at timestamp_ntz"
DAILY = "daily_revenue"
DAILY_CHANGES = "daily_revenue_changes"
LINE = ["file_name", "line_no"]


def counted_deliveries(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """The lines of ``lines`` that belong to the first delivery of their file, each once.

    Files not seen before enter the warehouse's list with their earliest arrival.
    """
    warehouse.append_ops(FILES, warehouse.spark.createDataFrame([], FILES_SCHEMA))
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    new = first.join(warehouse.ops(FILES, FILES_SCHEMA), "file_name", "left_anti")
    warehouse.append_ops(FILES, new.coalesce(1))
    known = warehouse.ops(FILES, FILES_SCHEMA)
    taken = lines.join(F.broadcast(known) if fits_broadcast(known) else known, DELIVERY, "left_semi")
    return taken.dropDuplicates([*DELIVERY, "line_no"])


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per order date of cleaned lines (NULL dates left out)."""
    return (
        lines.filter(F.col("sales_order_date").isNotNull())
        .groupBy(F.col("sales_order_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_quantity").cast("long").alias("units"),
            F.sum("sales_sales").alias("revenue"),
        )
    )


def take_batch(warehouse: Warehouse, lines: DataFrame, part: str, as_of=None) -> None:
    """Carry delivered lines into every table under the name ``part``; tables that have it are left as they are."""
    # Good and rejected lines are written from one parse.
    parsed = parse_sales_lines(counted_deliveries(warehouse, lines)).persist()
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    warehouse.extend("bronze", QUARANTINE, parsed.filter(bad).select(*DELIVERY, "line_no", "line", "reason"), part)
    warehouse.extend("bronze", SALES, parsed.filter(good).select(*LINE, *BRONZE[SALES].names), part)
    parsed.unpersist()
    raw = warehouse.parts("bronze", SALES).get(part)
    if raw is None:  # a reload has folded the batch into the tables
        return
    cleaned = raw.select(*LINE, *clean_sales_columns(raw), load_stamp(as_of).alias("dwh_create_date"))
    warehouse.extend("silver", SALES, cleaned, part)
    warehouse.extend("gold", DAILY_CHANGES, daily_revenue(cleaned), part)
    totals = [F.sum(c).alias(c) for c in ("lines", "units", "revenue")]
    warehouse.replace("gold", DAILY, warehouse.table("gold", DAILY_CHANGES).groupBy("order_date").agg(*totals))


def start_sales_stream(
    warehouse: Warehouse,
    deliveries: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    as_of=None,
) -> StreamingQuery:
    """Start the stream from the folder ``deliveries`` into ``warehouse``.

    With ``available_now`` it takes every delivery present and stops, which
    makes an incremental batch job. ``files_per_batch`` bounds a micro-batch;
    without it, all files that wait are taken together.
    """
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        if not warehouse.exists(layer, SALES):
            warehouse.recreate_tables(layer, {SALES: schemas[SALES]})
    source = warehouse.spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)

    def take(batch: DataFrame, number: int) -> None:
        take_batch(warehouse, batch, f"{checkpoint}/{number}", as_of)

    writer = source.parquet(deliveries).writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_sales(warehouse: Warehouse) -> DataFrame:
    """The cleaned order lines that came with delivered files since silver was last reloaded, with file and line number."""
    columns = [*LINE, *(c for c in SILVER[SALES].names if c != "dwh_create_date")]
    source = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no")]
    out = warehouse.table("silver", SALES).limit(0).select("*", *source).select(*columns)
    for part in warehouse.parts("silver", SALES).values():
        out = out.unionByName(part.select(*columns))
    return out
