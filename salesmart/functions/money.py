"""Money and verdict expressions.

Money is ``decimal(18,2)`` on input.  Line revenue and sums are exact
``decimal(38,2)``; comparisons happen in decimal and only the reported values
are converted to double, so a revenue that equals its target is a tie and not
a floating-point near miss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

# Verdict labels of the attainment report: reached / not reached.
REACHED = "SIM"
MISSED = "NAO"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantidade", price: str | Column = "preco_unitario") -> Column:
    """Quantity times unit price, exact; null when either factor is null."""
    return (_col(quantity).cast(T.DecimalType(20, 0)) * _col(price)).cast(MONEY_SUM)


def reached(revenue: str | Column, target: str | Column) -> Column:
    """'SIM' when revenue is at least the target (a tie counts), else 'NAO'.

    A null on either side is not a reach, so the result is never null.
    """
    return F.when(_col(revenue) >= _col(target), F.lit(REACHED)).otherwise(F.lit(MISSED))


def as_double(c: str | Column) -> Column:
    """Report conversion of an exact money value."""
    return _col(c).cast(T.DoubleType())
