"""Amount and price repair for order lines.

Both repairs read the raw row: the price fix divides the raw amount, not the
repaired one. Use them in a single ``select`` so neither sees the other's
output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions._cols import as_col


def repair_amount(amount, quantity, price) -> Column:
    """Use quantity x |price| when the amount is NULL, not positive or disagrees.

    With a NULL quantity or price the disagreement test is unknown, so a
    positive amount is kept.
    """
    a, q, p = as_col(amount), as_col(quantity), as_col(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected).otherwise(a)


def repair_price(amount, quantity, price) -> Column:
    """Use |raw amount| / quantity when the price is NULL or not positive.

    NULL when the quantity is 0 or NULL or the amount is NULL.
    """
    a, q, p = as_col(amount), as_col(quantity), as_col(price)
    bad = p.isNull() | (p <= 0)
    return F.when(bad, F.try_divide(F.abs(a), F.nullif(q, F.lit(0)).cast("double"))).otherwise(p)


def fill_default(c, value) -> Column:
    """``c``, or ``value`` where it is NULL."""
    return F.coalesce(as_col(c), F.lit(value))
