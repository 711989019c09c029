"""Typed parsing of comma-separated lines against a fixed schema.

Fields split on every comma (quotes are ordinary characters) and bind by
position. An empty field is NULL; spaces are kept. A line is good when it has
exactly as many fields as the schema, every numeric or date field is NULL or
parses completely, and every string fits its maximum length. Bad lines are
not dropped: they come back with a reason, checked in this order:
``field_count``, ``type``, ``length``.

Everything is built from Spark expressions (``split``, ``try_cast``,
``try_to_date``, regular expressions), so parsing runs in the scan tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Complete-text patterns for numeric fields (surrounding spaces allowed). An
# integer has at most 19 significant digits, so it always fits decimal(20,0).
INTEGER_TEXT = r"^ *[+-]?0*[0-9]{1,19} *$"
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_RANGES = {
    "bigint": (-(2**63), 2**63 - 1),
    "int": (-(2**31), 2**31 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "tinyint": (-(2**7), 2**7 - 1),
}

FIELD_COUNT = "field_count"
TYPE = "type"
LENGTH = "length"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _typed(field: Column, dtype: T.DataType) -> Column:
    """The value of one text field, NULL when it is absent or does not parse completely.

    Numbers are checked against a pattern before they are cast, so no cast
    can fail under ANSI mode and no bad value costs an exception (which makes
    ``try_cast`` to integers slow).
    """
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        lo, hi = INTEGER_RANGES[dtype.simpleString()]
        number = F.when(field.rlike(INTEGER_TEXT), F.trim(field).cast("decimal(20,0)"))
        return F.when(number.between(F.lit(lo), F.lit(hi)), number.cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(field.rlike(DECIMAL_TEXT), field.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(field.rlike(DATE_TEXT), F.try_to_date(field, "yyyy-MM-dd"))
    return field.try_cast(dtype)


def parse_fields(
    df: DataFrame,
    line: Column,
    schema: T.StructType,
    max_lengths: Mapping[str, int],
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse ``line`` into ``schema`` columns plus ``reason`` (NULL for good lines).

    ``keep`` lists input columns carried through unchanged (such as file name
    and line number); the raw text is kept as ``line``.
    """
    keep = keep or []
    parts = "__fields"
    # The split fields come out of a one-element explode. A filter on the
    # parse result (good or rejected rows) is then moved no further down than
    # the explode, instead of below the split with the split written out once
    # per field reference, which would split every line dozens of times.
    split_once = F.explode(F.array(F.split(F.col("line"), ",", -1)))
    staged = df.select(*keep, line.alias("line")).select(*keep, "line", split_once.alias(parts))
    texts = [F.when(F.get(F.col(parts), i) != "", F.get(F.col(parts), i)) for i in range(len(schema.fields))]
    typed = staged.select(
        *keep,
        "line",
        F.size(F.col(parts)).alias("__n"),
        *[t.alias(f"__text{i}") for i, t in enumerate(texts)],
        *[_typed(t, f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)],
    )
    type_ok = F.lit(True)
    too_long = F.lit(False)
    for i, f in enumerate(schema.fields):
        text = F.col(f"__text{i}")
        if not isinstance(f.dataType, T.StringType):
            type_ok = type_ok & (text.isNull() | F.col(f.name).isNotNull())
        if f.name in max_lengths:
            too_long = too_long | F.coalesce(F.length(text) > max_lengths[f.name], F.lit(False))
    reason = (
        F.when(F.col("__n") != len(schema.fields), F.lit(FIELD_COUNT))
        .when(~type_ok, F.lit(TYPE))
        .when(too_long, F.lit(LENGTH))
    )
    # The reason also comes out of a one-element explode, so a filter on it
    # stays above the parse and reads the parsed values instead of having the
    # parse expressions rewritten into its condition.
    return typed.select(*keep, "line", *schema.names, F.explode(F.array(reason)).alias("reason"))
