"""The sales fact stored so that a filter on customer, product or date alone skips most files.

Sorting by one column only helps filters on that column. Here the rows are halved by customer, each half by product, each
quarter by date, and so on in turn, until there are as many boxes as files. Every file then covers a narrow range of all
three columns, which readers see in the Parquet statistics.

The cuts come from a bounded sample of rows. Rows with equal values are told apart by a hash, so a customer with a third of
all lines is spread over several files instead of filling one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans.loads import filled_warehouse
from goldleaf.sources.warehouse import Warehouse

FACT = "fact_sales"
COLUMNS = ["customer_key", "product_key", "order_date"]
# Sampled rows for each file.
SAMPLE = 1_000


def box_number(fact: DataFrame, files: int) -> Column:
    """The box of each row, from 0 to ``files`` - 1, all of about the same size."""
    keys = [F.coalesce(F.unix_date(c) if c == "order_date" else F.col(c), F.lit(-1)).cast("bigint") for c in COLUMNS]
    tie = F.xxhash64(*fact.columns)
    share = min(1.0, files * SAMPLE / max(1, fact.count()))
    sample = np.array([tuple(r) for r in fact.select(*keys, tie).sample(False, share, seed=11).collect()], np.int64).reshape(-1, len(keys) + 1)

    def cut(rows: np.ndarray, first: int, boxes: int, turn: int) -> Column:
        if boxes == 1 or len(rows) < 2:
            return F.lit(first)
        rows = rows[np.lexsort((rows[:, -1], rows[:, turn]))]
        left = boxes // 2
        at = max(1, len(rows) * left // boxes)
        value, hash_ = rows[at, turn].item(), rows[at, -1].item()
        below = (keys[turn] < value) | ((keys[turn] == value) & (tie < hash_))
        after = (turn + 1) % len(keys)
        return F.when(below, cut(rows[:at], first, left, after)).otherwise(cut(rows[at:], first + left, boxes - left, after))

    return cut(sample, 0, files, 0)


def cluster_fact_files(warehouse: Warehouse, files: int = 64) -> DataFrame:
    """Store ``gold.fact_sales`` again in ``files`` files; rows and ranges of each."""
    fact = warehouse.table("gold", FACT)
    parts = list(warehouse.parts("gold", FACT))
    warehouse.replace("gold", FACT, fact.repartitionById(files, box_number(fact, files)))
    warehouse.fold("gold", FACT, parts)
    ranges = [f(c).alias(f"{name}_{c}") for c in COLUMNS for name, f in (("min", F.min), ("max", F.max))]
    stored = warehouse.table("gold", FACT)
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ranges)


def cluster_fact_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact of the warehouse built from ``root`` by customer, product and date; rows and ranges of each file."""
    return cluster_fact_files(filled_warehouse(spark, root, "files"))
