"""Small table-shaping operators used by the layer builders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (source to business name), in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows of open-ended versions: those whose ``end`` is NULL."""
    return df.filter(F.col(end).isNull())
