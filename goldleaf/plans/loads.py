"""Layer loads: feeds to bronze, bronze to silver, silver to gold, with a load log.

Every table is replaced through :class:`~goldleaf.sources.warehouse.Warehouse`,
so a failed or stopped load leaves the previous version in place and a rerun
never doubles rows. Row counts come from observations on the writes
themselves (one pass over the data). Each table gets a log row with its
counts and timings, and each layer a summary row; the log is an
append-only table in the warehouse.

On the first failure a load logs the failing table with the error's class
and message, logs the remaining tables as skipped, and raises.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.dates import as_timestamp
from goldleaf.plans.gold import dim_customers, dim_products, fact_sales
from goldleaf.plans.silver import SILVER_BUILDERS, SilverTables
from goldleaf.session import stored
from goldleaf.sources.feeds import DELIVERY, parse_feed, parse_sales_lines
from goldleaf.sources.schemas import BRONZE, FEED_ORDER, SILVER
from goldleaf.sources.tables import RawTables, read_table
from goldleaf.sources.warehouse import Warehouse

LOG_SCHEMA = (
    "run_id string, layer string, table_name string, status string, rows bigint, rows_rejected bigint, "
    "started_at timestamp, ended_at timestamp, seconds bigint, error_class string, error_message string"
)
LOG_TABLE = "load_log"
REJECTS_SCHEMA = "run_id string, table_name string, line string, reason string"
REJECTS_TABLE = "rejected_lines"
# Lines of a feed that may fail to fit before its load is refused.
MAX_ERRORS = 10
GOLD_OBJECTS = ["dim_customers", "dim_products", "fact_sales"]


class LoadFailed(RuntimeError):
    """A layer load stopped at a failing table; the log holds the details."""

    def __init__(self, layer: str, table: str, cause: BaseException):
        super().__init__(f"{layer} load failed at {table}: {cause}")
        self.layer = layer
        self.table = table
        self.__cause__ = cause


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _error_class(e: BaseException) -> str:
    if isinstance(e, PySparkException):
        cond = e.getCondition()
        if cond:
            return cond
    return type(e).__name__


def _run_steps(
    warehouse: Warehouse,
    layer: str,
    steps: list[tuple[str, Callable[[], tuple[int, int]]]],
    run_id: str | None,
) -> DataFrame:
    """Run ``steps`` in order, log each and the layer, and raise on the first failure.

    Each step returns (rows written, rows rejected).
    """
    run_id = run_id or uuid.uuid4().hex
    log: list[tuple] = []
    layer_start = _now()
    failure = None
    for name, step in steps:
        if failure is not None:
            log.append((run_id, layer, name, "skipped", None, None, None, None, None, None, None))
            continue
        started, t0 = _now(), time.monotonic()
        try:
            rows, rejected = step()
        except Exception as e:
            failure = (name, e)
            log.append(
                (run_id, layer, name, "failed", None, None, started, _now(), int(time.monotonic() - t0),
                 _error_class(e), str(e))
            )
            continue
        log.append(
            (run_id, layer, name, "success", rows, rejected, started, _now(), int(time.monotonic() - t0), None, None)
        )
    ok = failure is None
    total = sum(r[4] or 0 for r in log) if ok else None
    rejected_total = sum(r[5] or 0 for r in log) if ok else None
    layer_end = _now()
    log.append(
        (run_id, layer, None, "success" if ok else "failed", total, rejected_total, layer_start, layer_end,
         int((layer_end - layer_start).total_seconds()), None if ok else _error_class(failure[1]),
         None if ok else str(failure[1]))
    )
    entries = warehouse.spark.createDataFrame(log, LOG_SCHEMA)
    warehouse.append_ops(LOG_TABLE, entries.coalesce(1))
    if failure is not None:
        raise LoadFailed(layer, failure[0], failure[1])
    return warehouse.spark.createDataFrame(log, LOG_SCHEMA)


def load_log(warehouse: Warehouse) -> DataFrame:
    """Every log row written to this warehouse."""
    return warehouse.ops(LOG_TABLE, LOG_SCHEMA)


# ---------------------------------------------------------------------------
# Bronze


class TooManyErrors(ValueError):
    """A feed has more lines that do not fit than its load allows."""

    def __init__(self, message: str, good: int, rejected: int):
        super().__init__(message)
        self.good = good
        self.rejected = rejected


def load_feed(warehouse: Warehouse, table: str, path: str, max_errors: int = MAX_ERRORS, run_id: str = "") -> tuple[int, int]:
    """Replace ``bronze.table`` with the good rows of the CSV feed at ``path``; see :func:`load_lines`."""
    return load_lines(warehouse, table, parse_feed(warehouse.spark, path, table), path, max_errors, run_id)


def load_lines(
    warehouse: Warehouse, table: str, parsed: DataFrame, source: str, max_errors: int = MAX_ERRORS, run_id: str = ""
) -> tuple[int, int]:
    """Replace ``bronze.table`` with the good rows of parsed lines; returns good and rejected lines.

    Rejected lines are counted on the same pass. With more than
    ``max_errors`` of them the table keeps its rows and the load fails. All
    rejected lines are stored with their reason either way.
    """
    obs = Observation(f"feed_{table}_{uuid.uuid4().hex[:8]}")
    bad = F.col("reason").isNotNull()
    counted = parsed.observe(obs, F.count_if(~bad).alias("good"), F.count_if(bad).alias("rejected"))
    good = counted.filter(~bad).select(*BRONZE[table].names)

    def check() -> None:
        rejected = int(obs.get["rejected"])
        if rejected:
            labels = [F.lit(run_id).alias("run_id"), F.lit(table).alias("table_name")]
            warehouse.append_ops(REJECTS_TABLE, parsed.filter(bad).select(*labels, "line", "reason"))
        if rejected > max_errors:
            message = f"{rejected} lines of {source} do not fit {table}; at most {max_errors} are allowed"
            raise TooManyErrors(message, int(obs.get["good"]), rejected)

    rows = warehouse.replace("bronze", table, good, accept=check)
    return rows, int(obs.get["rejected"])


def load_deliveries(warehouse: Warehouse, lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Load every delivered sales file into the bronze sales table by full refresh, oldest first.

    A file with more than ``max_errors`` lines that do not fit is refused: the
    table keeps its rows, the failure is logged and the next file is loaded.
    Returns one row per delivery with its counts and the rows that the table
    then held. Lines that were sent twice within a delivery count once. All
    deliveries are parsed, counted, logged and stored together, and the table
    is written once.
    """
    table = "crm_sales_details"
    # Arrival times travel as text, so no time zone of the driver takes part.
    lines = lines.withColumn("received_at", F.col("received_at").cast("string"))
    started, t0 = _now(), time.monotonic()
    run_id = F.concat_ws(" ", *DELIVERY)
    parsed = stored(parse_sales_lines(lines.dropDuplicates([*DELIVERY, "line_no"])), "deliveries")
    bad = F.col("reason").isNotNull()
    counts = parsed.groupBy(*DELIVERY).agg(F.count_if(~bad).alias("good"), F.count_if(bad).alias("rejected"))
    counts = lines.select(*DELIVERY).distinct().join(counts, DELIVERY, "left").fillna(0, ["good", "rejected"])
    fits = F.col("rejected") <= max_errors
    # One row for each delivery: the table holds the last one that was accepted, or what it held before.
    earlier = warehouse.table("bronze", table).count() if warehouse.exists("bronze", table) else 0
    held = F.last(F.when(fits, F.col("good")), ignorenulls=True).over(Window.orderBy("received_at", "file_name"))
    summary = counts.select(
        *DELIVERY, "good", "rejected", F.when(fits, "success").otherwise("failed").alias("status"), F.coalesce(held, F.lit(earlier)).alias("held")
    )
    summary = stored(summary, "summary")

    labels = [run_id.alias("run_id"), F.lit(table).alias("table_name")]
    warehouse.append_ops(REJECTS_TABLE, parsed.filter(bad).select(*labels, "line", "reason"))
    newest = summary.filter("status = 'success'").orderBy(F.desc("received_at"), F.desc("file_name")).first()
    if newest:
        last = (F.col("file_name") == newest.file_name) & (F.col("received_at") == newest.received_at)
        warehouse.replace("bronze", table, parsed.filter(last & ~bad).select(*BRONZE[table].names))
    failed = F.col("status") == "failed"
    message = F.concat("rejected", F.lit(" lines of "), "file_name", F.lit(f" do not fit {table}; at most {max_errors} are allowed"))
    log = {
        "run_id": run_id,
        "layer": F.lit("bronze"),
        # One row for the table and one for the layer, as every load has them.
        "table_name": F.explode(F.array(F.lit(table), F.lit(None))),
        "status": F.col("status"),
        "rows": F.when(~failed, F.col("good")),
        "rows_rejected": F.when(~failed, F.col("rejected")),
        "started_at": F.lit(started),
        "ended_at": F.lit(_now()),
        "seconds": F.lit(int(time.monotonic() - t0)).cast("bigint"),
        "error_class": F.when(failed, TooManyErrors.__name__),
        "error_message": F.when(failed, message),
    }
    warehouse.append_ops(LOG_TABLE, summary.select(*[value.alias(name) for name, value in log.items()]))
    return summary.select(
        "file_name",
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("good").alias("good_lines"),
        F.col("rejected").alias("rejected_lines"),
        "status",
        F.col("held").alias("table_rows"),
    ).orderBy("received_at", "file_name")


def load_bronze(
    warehouse: Warehouse, feeds: Mapping[str, str], run_id: str | None = None, max_errors: int = MAX_ERRORS
) -> DataFrame:
    """Load the six CSV feeds (table name to path), CRM feeds first; returns this run's log rows."""
    run_id = run_id or uuid.uuid4().hex
    order = [t for t in FEED_ORDER if t in feeds] + [t for t in feeds if t not in FEED_ORDER]
    steps = [(t, (lambda t=t: load_feed(warehouse, t, feeds[t], max_errors, run_id))) for t in order]
    return _run_steps(warehouse, "bronze", steps, run_id)


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Every feed line that a load of this warehouse has rejected, with the reason."""
    return warehouse.ops(REJECTS_TABLE, REJECTS_SCHEMA)


# ---------------------------------------------------------------------------
# Silver


def load_silver(
    warehouse: Warehouse,
    as_of=None,
    bronze: Mapping[str, DataFrame] | RawTables | None = None,
    run_id: str | None = None,
    tables: list[str] | None = None,
) -> DataFrame:
    """Rebuild the silver tables from bronze, stamped with ``as_of`` (default: the reporting date).

    ``bronze`` defaults to the warehouse's bronze tables; raw tables read
    elsewhere can be passed instead.
    """
    stamp = as_timestamp(as_of)
    names = tables or list(SILVER_BUILDERS)

    def source(t: str) -> DataFrame:
        if bronze is None:
            return warehouse.table("bronze", t)
        if isinstance(bronze, RawTables):
            return bronze.table(t)
        return bronze[t]

    def step(t: str) -> tuple[int, int]:
        parts = list(warehouse.parts("bronze", t)) if bronze is None else []
        rows = warehouse.replace("silver", t, SILVER_BUILDERS[t](source(t), stamp))
        warehouse.fold("silver", t, parts)
        return rows, 0

    steps = [(t, (lambda t=t: step(t))) for t in names]
    return _run_steps(warehouse, "silver", steps, run_id)


def silver_snapshot(warehouse: Warehouse) -> SilverTables:
    """The current silver tables, each pinned to its committed version."""
    return SilverTables.from_tables({t: warehouse.table("silver", t) for t in SILVER_BUILDERS})


# ---------------------------------------------------------------------------
# Gold


def publish_gold(warehouse: Warehouse, silver: SilverTables | None = None, run_id: str | None = None) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales from one silver snapshot.

    The dimensions are written first and the fact is built from the written
    dimensions, so every surrogate key in the fact is the one stored in its
    dimension. Returns one row per object with its row count.
    """
    parts = [] if silver else list(warehouse.parts("silver", "crm_sales_details"))
    silver = silver or silver_snapshot(warehouse)
    counts: dict[str, int] = {}

    def dims_step(name: str, build) -> tuple[int, int]:
        counts[name] = warehouse.replace("gold", name, build(silver))
        return counts[name], 0

    def fact_step() -> tuple[int, int]:
        fact = fact_sales(silver.sales, warehouse.table("gold", "dim_customers"), warehouse.table("gold", "dim_products"))
        counts["fact_sales"] = warehouse.replace("gold", "fact_sales", fact)
        warehouse.fold("gold", "fact_sales", parts)
        return counts["fact_sales"], 0

    steps = [
        ("dim_customers", lambda: dims_step("dim_customers", dim_customers)),
        ("dim_products", lambda: dims_step("dim_products", dim_products)),
        ("fact_sales", fact_step),
    ]
    _run_steps(warehouse, "gold", steps, run_id)
    return warehouse.spark.createDataFrame([(n, counts[n]) for n in GOLD_OBJECTS], "name string, rows bigint")


# ---------------------------------------------------------------------------
# Whole warehouse


def refresh_warehouse(warehouse: Warehouse, feeds: Mapping[str, str], as_of=None) -> DataFrame:
    """Feeds to gold: create missing layers, then bronze, silver and gold in order.

    Each table replace is atomic, so after a failed or stopped run a rerun
    ends with the same tables as an uninterrupted run. Returns one row per
    layer with the number of tables written and their total rows.
    """
    warehouse.create_layers()
    run_id = uuid.uuid4().hex
    bronze = load_bronze(warehouse, feeds, run_id=run_id)
    silver = load_silver(warehouse, as_of, run_id=run_id)
    gold = publish_gold(warehouse, run_id=run_id)

    def tables_rows(log: DataFrame) -> tuple[int, int]:
        rows = log.filter(F.col("table_name").isNotNull()).collect()
        return len(rows), sum(r["rows"] for r in rows)

    b, s = tables_rows(bronze), tables_rows(silver)
    g_rows = gold.collect()
    summary = [
        ("bronze", b[0], b[1], "success"),
        ("silver", s[0], s[1], "success"),
        ("gold", len(g_rows), sum(r["rows"] for r in g_rows), "success"),
    ]
    return warehouse.spark.createDataFrame(summary, "layer string, tables int, rows bigint, status string")


def open_warehouse(spark: SparkSession, root: str, catalog_prefix: str = "") -> Warehouse:
    """The warehouse under ``root`` with its layers created and committed tables registered."""
    wh = Warehouse(spark, root, catalog_prefix)
    wh.create_layers()
    return wh


def set_up(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the layers and the empty bronze and silver tables that are missing; gold waits to be published.

    With ``reset`` every table and gold view of this warehouse leaves the
    catalog first, whatever it holds, and the layers with them. Stored files
    stay for the storage's retention policy. A layer in which others have
    tables or views stays with these.
    """
    if reset:
        for layer, table in warehouse.tables():
            warehouse.drop(layer, table)
        for name in GOLD_OBJECTS:
            warehouse.unpublish("gold", name)
        warehouse.drop_layers()
    warehouse.create_layers()
    for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
        warehouse.recreate_tables(layer, {t: schema for t, schema in schemas.items() if not warehouse.exists(layer, t)})


# ---------------------------------------------------------------------------
# Entry points over a folder of raw tables. Each run writes into a new
# warehouse under the session's shared folder (``spark.checkpoint.dir``).


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    from goldleaf.session import run_folder

    folder = run_folder(spark, name)
    return open_warehouse(spark, folder, catalog_prefix=f"{name}_{folder[-12:]}_")


def filled_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """A new warehouse with all layers built from the raw tables in ``root``."""
    warehouse = fresh_warehouse(spark, name)
    for table in FEED_ORDER:
        warehouse.replace("bronze", table, read_table(spark, root, table))
    load_silver(warehouse)
    publish_gold(warehouse)
    return warehouse


def load_within_error_budget_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered files in ``root`` one after the other over the order lines there; one row per delivery."""
    wh = fresh_warehouse(spark, "budget")
    wh.replace("bronze", "crm_sales_details", read_table(spark, root, "crm_sales_details"))
    return load_deliveries(wh, read_table(spark, root, "sales_feed_lines"))


def reset_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill a warehouse from ``root``, set it up again without and with a reset; the rows of each table at each point."""
    wh = filled_warehouse(spark, root, "reset")
    layers = [("bronze", t) for t in BRONZE] + [("silver", t) for t in SILVER]

    def rows() -> list[int]:
        return [spark.table(wh.qualified(layer, table)).count() for layer, table in layers]

    loaded = rows()
    set_up(wh)
    kept = rows()
    set_up(wh, reset=True)
    counts = [(*names, *n) for names, *n in zip(layers, loaded, kept, rows())]
    columns = "layer string, table_name string, rows_loaded bigint, rows_kept bigint, rows_after_reset bigint"
    return spark.createDataFrame(counts, columns)


def load_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver load from the raw tables in ``root``; one log row per table."""
    wh = fresh_warehouse(spark, "silver")
    log = load_silver(wh, bronze=RawTables(spark, root))
    return log.filter(F.col("table_name").isNotNull()).select(
        "layer", "table_name", "status", F.col("rows").alias("rows_written"), "seconds"
    )


def silver_table_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Replace one silver table from its raw table in ``root`` and read it back."""
    wh = fresh_warehouse(spark, "silver")
    load_silver(wh, bronze=RawTables(spark, root), tables=[table])
    return wh.table("silver", table)


def silver_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_customers`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "crm_customer_info")


def silver_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_products`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "crm_product_info")


def silver_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_sales`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "crm_sales_details")


def silver_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_demographics`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "erp_cust_az12")


def silver_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_locations`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "erp_loc_a101")


def silver_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver_categories`` from the raw tables in ``root`` and read it back."""
    return silver_table_job(spark, root, "erp_px_cat_g1v2")


def _published(spark: SparkSession, root: str) -> Warehouse:
    from goldleaf.plans.context import open_silver

    wh = fresh_warehouse(spark, "gold")
    publish_gold(wh, silver=open_silver(spark, root))
    return wh


def publish_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three gold objects from the raw tables in ``root``; their row counts."""
    from goldleaf.plans.context import open_silver

    wh = fresh_warehouse(spark, "gold")
    return publish_gold(wh, silver=open_silver(spark, root))


def _dimension(spark: SparkSession, root: str, name: str, build: Callable[[SilverTables], DataFrame]) -> DataFrame:
    from goldleaf.plans.context import open_silver

    wh = fresh_warehouse(spark, "gold")
    wh.replace("gold", name, build(open_silver(spark, root)))
    return wh.table("gold", name)


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``dim_customers`` from the raw tables in ``root`` and read it back."""
    return _dimension(spark, root, "dim_customers", dim_customers)


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``dim_products`` from the raw tables in ``root`` and read it back."""
    return _dimension(spark, root, "dim_products", dim_products)


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``fact_sales`` from the raw tables in ``root`` and read it back."""
    return _published(spark, root).table("gold", "fact_sales")


def materialize_fact_by_month(warehouse: Warehouse, fact: DataFrame) -> str:
    """Store the fact partitioned by order month (``order_month``, NULL its own partition).

    The new version is written beside the old one and switched to only after
    it is complete, so readers never see a partial table. Returns the table's
    catalog name.
    """
    # Rebalancing by month lets adaptive execution write each month from a few
    # well-filled tasks: small months are combined, a month holding a large
    # share of the lines is split, instead of every task writing a small file
    # into every month.
    by_month = fact.withColumn("order_month", F.trunc("order_date", "month")).hint("rebalance", "order_month")
    warehouse.replace("gold", "fact_sales_by_month", by_month, partition_by=["order_month"])
    return warehouse.qualified("gold", "fact_sales_by_month")


def materialize_fact_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Materialize the fact by month from the raw tables in ``root``; rows and amount per month."""
    from goldleaf.plans.context import open_star

    wh = fresh_warehouse(spark, "factmonth")
    name = materialize_fact_by_month(wh, open_star(spark, root).fact_sales())
    return spark.table(name).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").alias("amount")
    )
