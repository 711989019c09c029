"""String rules shared by the cleansing and matching steps.

Every rule is a plain Column expression built from Spark built-ins, so it
stays inside whole-stage codegen and runs where the data lives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions._cols import as_col


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only (tabs, CR survive)."""
    return F.trim(as_col(c))


def norm(c) -> Column:
    """Upper-cased, space-trimmed value: the form code decoders compare."""
    return F.upper(F.trim(as_col(c)))


def match_key(c) -> Column:
    """Join key that ignores case and trailing spaces.

    Source systems compare their string keys case-insensitively and ignore
    trailing blanks; Spark compares bytes, so every key-based match in the
    warehouse goes through this form.
    """
    return F.upper(F.rtrim(as_col(c)))


def key_suffix(c, start: int = 7) -> Column:
    """Product number: the trimmed key from character ``start`` on ('' when shorter)."""
    return F.substr(F.trim(as_col(c)), F.lit(start))


def key_category(c, width: int = 5) -> Column:
    """Category id: the first ``width`` characters of the trimmed key, '-' turned into '_'."""
    return F.replace(F.substring(F.trim(as_col(c)), 1, width), F.lit("-"), F.lit("_"))


def strip_prefix(c, prefix: str) -> Column:
    """Drop one leading ``prefix`` matched in any letter case; never trims."""
    col = as_col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == prefix.upper(),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def strip_separator(c, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; never trims."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))


def squeeze_spaces(c) -> Column:
    """Upper-cased value with every space removed (identity-matching form)."""
    return F.upper(F.replace(as_col(c), F.lit(" "), F.lit("")))
