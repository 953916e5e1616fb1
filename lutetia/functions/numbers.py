"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction. Anything else
# ('NaN', 'inf', '12d', '1e5', '') is not a number here.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_number(col: Column | str) -> Column:
    """The value of plain decimal text as a double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
