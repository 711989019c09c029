"""Opening the raw tables of a folder as silver tables or a star schema."""

from __future__ import annotations

from pyspark.sql import SparkSession

from goldleaf.plans.gold import Star
from goldleaf.plans.silver import SilverTables
from goldleaf.sources.tables import RawTables


def open_raw(spark: SparkSession, root: str) -> RawTables:
    """The raw tables in ``root``."""
    return RawTables(spark, root)


def open_silver(spark: SparkSession, root: str, as_of=None) -> SilverTables:
    """Silver tables built from the raw tables in ``root``, stamped with ``as_of`` (default: the reporting date)."""
    return SilverTables.from_raw(RawTables(spark, root), as_of)


def open_star(spark: SparkSession, root: str, as_of=None) -> Star:
    """The star schema built from the raw tables in ``root``."""
    return Star(open_silver(spark, root, as_of))
