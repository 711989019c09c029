"""Reading raw tables delivered as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.sources.schemas import BRONZE


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet``.

    Raw warehouse tables are read with their fixed schema, which spares the
    footer reads of schema inference and pins the column types.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = BRONZE.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


class RawTables:
    """The six raw feeds of one delivery folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in BRONZE:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
