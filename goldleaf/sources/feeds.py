"""Raw feeds: CSV extracts and delivered daily sales files.

CSV feeds are read line by line (the header of every file skipped by Spark's
CSV reader, which sees each line as a single field) and then typed by
:func:`goldleaf.sources.delimited.parse_fields`, so a row with too few or too
many fields, a bad number or an over-long string is rejected with a reason
instead of being silently truncated or padded with NULLs. Reading the whole
line keeps column pruning from hiding malformed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.joins import fits_broadcast
from goldleaf.sources.delimited import parse_fields, strip_one_cr
from goldleaf.sources.schemas import BRONZE, max_lengths

# A field separator that does not occur in text (control characters around a
# word), so the CSV reader returns each line whole as a single field.
_WHOLE_LINE = "\u0001\u0002\u0003line\u0003\u0002\u0001"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of CSV files at ``path`` (headers and blank lines skipped), as ``line``."""
    return (
        spark.read.schema("line string")
        .options(
            header=True,
            sep=_WHOLE_LINE,
            quote="",
            escape="",
            comment="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue=None,
            mode="PERMISSIVE",
        )
        .csv(path)
        .filter(F.col("line").isNotNull())
    )


def parse_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every data line of the feed typed to the bronze schema of ``table``, with ``reason``."""
    lines = read_lines(spark, path)
    return parse_fields(lines, F.col("line"), BRONZE[table], max_lengths(table))


def split_rejects(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``columns``, rejected rows with line and reason)."""
    good = parsed.filter(F.col("reason").isNull()).select(*columns)
    bad = parsed.filter(F.col("reason").isNotNull())
    return good, bad


def read_feed(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed good rows and rejected lines of one CSV feed."""
    return split_rejects(parse_feed(spark, path, table), BRONZE[table].names)


# ---------------------------------------------------------------------------
# Delivered daily sales files, one row per text line.

DELIVERY = ["file_name", "received_at"]


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines of every delivery, typed to the raw sales schema.

    Line 1 of each file is its header. One trailing carriage return is
    removed; lines that are then empty are ignored. Output keeps
    file_name, received_at, line_no and line, plus the nine typed fields and
    ``reason`` (NULL for good lines).
    """
    text = strip_one_cr(F.col("line"))
    data = lines.filter(F.col("line_no") != 1).withColumn("line", text).filter(F.col("line") != "")
    return parse_fields(
        data,
        F.col("line"),
        BRONZE["crm_sales_details"],
        max_lengths("crm_sales_details"),
        keep=["file_name", "received_at", "line_no"],
    )


def good_sales_lines(lines: DataFrame) -> DataFrame:
    """Good delivered lines typed to the raw sales schema, with file name, arrival and line number."""
    parsed = parse_sales_lines(lines)
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "received_at", "line_no", *BRONZE["crm_sales_details"].names
    )


def rejected_sales_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines that do not fit, with the text (without its trailing CR) and the reason."""
    parsed = parse_sales_lines(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "received_at", "line_no", "line", "reason")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file name (re-deliveries dropped).

    The earliest arrival per name is a small aggregate (one row per file).
    When its measured size allows, the semi join that applies it broadcasts
    the file names, so the lines never shuffle and a very large file cannot
    pile up in one task.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    if fits_broadcast(first):
        first = F.broadcast(first)
    return lines.join(first, DELIVERY, "left_semi")
