"""Daily run over delivered sales files: new lines go through all layers, the rest stays as it is.

Deliveries that the warehouse has not seen form a batch. The batch is written
down first, then added to the bronze order lines as one part, cleaned into the
silver table, given the published dimensions' keys in the fact, and counted in
the monthly revenue. Every step takes a batch once, so a stopped run is
finished by the next one and a repeated run changes nothing. A full reload of
silver or gold takes in the batches that the layer before it holds.

A file that was delivered by mistake can be withdrawn. Its rows are told from equal
ones by the file name that the bronze part of its batch keeps, and the batch's silver
and gold parts are made again from what is left of it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.dates import month_start
from goldleaf.operators.joins import fits_broadcast
from goldleaf.plans.gold import fact_sales
from goldleaf.plans.loads import filled_warehouse, fresh_warehouse, load_silver, publish_gold
from goldleaf.plans.silver import silver_sales
from goldleaf.sources.feeds import DELIVERY, parse_sales_lines
from goldleaf.sources.schemas import BRONZE, FEED_ORDER
from goldleaf.sources.tables import read_table
from goldleaf.sources.warehouse import Warehouse

SALES = "crm_sales_details"
QUARANTINE = "rejected_sales_lines"
REVENUE = "monthly_revenue"
FILES = "sales_files"
FILES_SCHEMA = "file_name string, received_at timestamp_ntz, batch string"
WITHDRAWALS = "withdrawn_sales_files"
# One row for each month that loses fact rows, one without a month for the file itself, and one when all is done.
WITHDRAWALS_SCHEMA = "file_name string, batch string, received_until timestamp_ntz, month date, lines bigint, finished boolean"


def withdrawals(warehouse: Warehouse) -> DataFrame:
    """The log of withdrawn files, with the fact rows that left each month."""
    if warehouse.has_ops(WITHDRAWALS):
        return warehouse.ops(WITHDRAWALS, WITHDRAWALS_SCHEMA)
    return warehouse.spark.createDataFrame([], WITHDRAWALS_SCHEMA)


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Every sales file taken so far and not withdrawn, with the arrival that counted and its batch."""
    return warehouse.ops(FILES, FILES_SCHEMA).join(withdrawals(warehouse), ["file_name", "batch"], "left_anti")


def ingest_sales_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add the good lines of files not seen before to ``bronze.crm_sales_details`` and quarantine the others.

    Of a file delivered several times only the earliest delivery counts. Of a withdrawn file, deliveries from before the
    withdrawal don't count.
    """
    lines = lines.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    warehouse.append_ops(FILES, warehouse.spark.createDataFrame([], FILES_SCHEMA))
    withdrawn = withdrawals(warehouse).groupBy("file_name").agg(F.max("received_until").alias("received_until"))
    deliveries = lines.select(*DELIVERY).distinct().join(withdrawn, "file_name", "left")
    deliveries = deliveries.filter("received_until IS NULL OR received_at > received_until")
    first = deliveries.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    new = first.join(ingested_files(warehouse), "file_name", "left_anti")
    warehouse.append_ops(FILES, new.withColumn("batch", F.lit(uuid.uuid4().hex)).coalesce(1))
    for (batch,) in ingested_files(warehouse).select("batch").distinct().collect():
        if warehouse.has_part("bronze", SALES, batch) and warehouse.has_part("bronze", QUARANTINE, batch):
            continue
        files = ingested_files(warehouse).filter(F.col("batch") == batch).select(*DELIVERY)
        taken = lines.join(F.broadcast(files) if fits_broadcast(files) else files, DELIVERY, "left_semi")
        parsed = parse_sales_lines(taken.dropDuplicates([*DELIVERY, "line_no"]))
        bad = F.col("reason").isNotNull()
        warehouse.extend("bronze", QUARANTINE, parsed.filter(bad).select(*DELIVERY, "line_no", "line", "reason"), batch)
        warehouse.extend("bronze", SALES, parsed.filter(~bad).select("file_name", "line_no", *BRONZE[SALES].names), batch)


def delivered_sales(warehouse: Warehouse) -> DataFrame:
    """The order lines that came with delivered files, with file name and line number."""
    source = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no")]
    out = warehouse.table("bronze", SALES).limit(0).select(*source, *BRONZE[SALES].names)
    for part in warehouse.parts("bronze", SALES).values():
        out = out.unionByName(part)
    return out


def apply_sales_files(warehouse: Warehouse, lines: DataFrame, as_of=None) -> None:
    """Carry newly delivered files from bronze to ``gold.monthly_revenue``; a stopped withdrawal is finished first."""
    finish_withdrawals(warehouse)
    ingest_sales_files(warehouse, lines)
    for batch, rows in warehouse.parts("bronze", SALES).items():
        warehouse.extend("silver", SALES, silver_sales(rows, as_of), batch)
    dimensions = [warehouse.table("gold", name) for name in ("dim_customers", "dim_products")]
    for batch, rows in warehouse.parts("silver", SALES).items():
        if not warehouse.has_part("gold", "fact_sales", batch):
            warehouse.extend("gold", "fact_sales", fact_sales(rows, *dimensions), batch)
    update_monthly_revenue(warehouse)


def withdraw_sales_file(warehouse: Warehouse, file_name: str, until: dt.datetime | None = None) -> None:
    """Take the rows of a file out of bronze, silver, gold and the monthly revenue again, and free its name.

    Deliveries of the file up to ``until`` (default: now) are withdrawn with it; a later one is loaded like a new file.
    Nothing happens if the file isn't loaded. Its rejected lines stay in quarantine. A stored sales cube has to be rebuilt.
    """
    finish_withdrawals(warehouse)
    loaded = ingested_files(warehouse).filter(F.col("file_name") == file_name).first() if warehouse.has_ops(FILES) else None
    if loaded is None:
        return
    last = F.localtimestamp() if until is None else F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")
    last = F.greatest(last, F.lit(loaded.received_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    left = warehouse.spark.createDataFrame([(None, 0)], "month date, lines bigint")
    rows = warehouse.parts("bronze", SALES).get(loaded.batch)
    if rows is not None and warehouse.has_part("gold", "fact_sales", loaded.batch):
        fact = _facts_of(warehouse, rows.filter(F.col("file_name") == file_name)).filter("order_date IS NOT NULL")
        left = left.unionByName(fact.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("lines")))
    entry = [F.lit(file_name).alias("file_name"), F.lit(loaded.batch).alias("batch"), last.alias("received_until")]
    # One file, so that the entry is there as a whole or not at all.
    warehouse.append_ops(WITHDRAWALS, left.select(*entry, "month", "lines", F.lit(False).alias("finished")).coalesce(1))
    finish_withdrawals(warehouse)


def _facts_of(warehouse: Warehouse, raw_lines: DataFrame) -> DataFrame:
    return fact_sales(silver_sales(raw_lines), warehouse.table("gold", "dim_customers"), warehouse.table("gold", "dim_products"))


def finish_withdrawals(warehouse: Warehouse) -> None:
    """Carry out the withdrawals that are in the log but not done. Every step can be repeated."""
    entries = withdrawals(warehouse).groupBy("file_name", "batch")
    pending = entries.agg(F.every(~F.col("finished")).alias("pending"), F.collect_set("month").alias("months")).filter("pending")
    for file_name, batch, _, months in pending.collect():
        rows = warehouse.parts("bronze", SALES).get(batch)
        # Without a bronze part, the lines went when bronze was loaded anew; other layers follow with their next reload.
        if rows is not None:
            warehouse.revise("bronze", SALES, rows.filter(F.col("file_name") != file_name), batch)
            rows = warehouse.parts("bronze", SALES)[batch]
            silver = warehouse.parts("silver", SALES).get(batch)
            if silver is not None:
                # The rows of other files keep their load time.
                loaded_at = silver.agg(F.max("dwh_create_date")).first()[0]
                warehouse.revise("silver", SALES, silver_sales(rows, loaded_at), batch)
            elif warehouse.has_part("silver", SALES, batch):
                load_silver(warehouse, tables=[SALES])
            if batch in warehouse.parts("gold", "fact_sales"):
                warehouse.revise("gold", "fact_sales", _facts_of(warehouse, rows), batch)
                update_monthly_revenue(warehouse, recount=months)
            elif warehouse.has_part("gold", "fact_sales", batch):
                publish_gold(warehouse)
                update_monthly_revenue(warehouse, rebuild=True)
        done = warehouse.spark.createDataFrame([(file_name, batch, None, None, None, True)], WITHDRAWALS_SCHEMA)
        warehouse.append_ops(WITHDRAWALS, done.coalesce(1))


def update_monthly_revenue(warehouse: Warehouse, rebuild: bool = False, recount: Sequence[dt.date] = ()) -> None:
    """Recompute the months of ``gold.monthly_revenue`` that have fact rows it does not count yet.

    These are the months whose number of delivered rows differs from the
    stored one, and those in ``recount``. Only their fact rows are read. After
    gold has been published anew, ``rebuild`` counts every month again.
    """
    month = month_start("order_date")
    facts = warehouse.spark.read.parquet(warehouse.location("gold", "fact_sales")).withColumn("is_new", F.lit(0))
    for part in warehouse.parts("gold", "fact_sales").values():
        facts = facts.unionByName(part.withColumn("is_new", F.lit(1)))
    stored = None
    if warehouse.exists("gold", REVENUE) and not rebuild:
        stored = warehouse.table("gold", REVENUE)
        added = facts.filter("is_new = 1 AND order_date IS NOT NULL").groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
        behind = added.join(stored, "month", "left").filter(~F.col("n").eqNullSafe(F.col("new_lines")))
        months = sorted({*recount, *(r.month for r in behind.select("month").collect())})
        if not months:
            return
        stored = stored.filter(~F.col("month").isin(months))
        # Ranges of dates reach the Parquet scan as filters, a computed month would not.
        wanted = F.lit(False)
        for m in months:
            wanted = wanted | ((F.col("order_date") >= F.lit(m)) & (F.col("order_date") < F.add_months(F.lit(m), 1)))
        facts = facts.filter(wanted)
    revenue = facts.filter("order_date IS NOT NULL").groupBy(month.alias("month")).agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_new").alias("new_lines"),
    )
    warehouse.replace("gold", REVENUE, revenue if stored is None else revenue.unionByName(stored))


def ingest_sales_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the delivered files in ``root`` to a bronze sales table with the order lines there; the lines added."""
    warehouse = fresh_warehouse(spark, "ingest")
    warehouse.replace("bronze", SALES, read_table(spark, root, SALES))
    ingest_sales_files(warehouse, read_table(spark, root, "sales_feed_lines"))
    return delivered_sales(warehouse)


def apply_sales_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse of the raw tables in ``root``, apply the delivered files, and read the monthly revenue."""
    warehouse = fresh_warehouse(spark, "daily")
    for table in FEED_ORDER:
        warehouse.replace("bronze", table, read_table(spark, root, table))
    load_silver(warehouse)
    publish_gold(warehouse)
    apply_sales_files(warehouse, read_table(spark, root, "sales_feed_lines"))
    return warehouse.table("gold", REVENUE)


def withdraw_sales_file_job(spark: SparkSession, root: str, file_name: str | None = None) -> DataFrame:
    """Apply the delivered files in ``root``, withdraw one (default: the last by name), and read the monthly revenue with the rows that left."""
    warehouse = filled_warehouse(spark, root, "withdrawal")
    lines = read_table(spark, root, "sales_feed_lines")
    apply_sales_files(warehouse, lines)
    withdraw_sales_file(warehouse, file_name or lines.agg(F.max("file_name")).first()[0])
    left = withdrawals(warehouse).groupBy("month").agg(F.sum("lines").alias("left"))
    revenue = warehouse.table("gold", REVENUE).join(left, "month", "left")
    return revenue.withColumn("withdrawn_lines", F.coalesce("left", F.lit(0)).cast("bigint")).drop("left")
