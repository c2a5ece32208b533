"""Rounding rules for money and scores.

Two rules are in use and they differ on purpose:

* :func:`round_exact` rounds the exact binary value of a double to ``digits``
  decimals, exact halves to even. This is how Python's ``round`` behaves and
  how quoted premiums are rounded. Spark's ``round``/``bround`` first scale the
  value, which changes a few thousand cents in every quarter million values;
  ``format_number`` formats the exact value with half-even rounding, so its
  text is parsed back.
* :func:`round_scaled` multiplies by ``10**digits``, rounds to the nearest
  integer (halves to even) and divides back, which is how vectorised numeric
  code rounds (claim payouts, credit risk scores).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(c: Column, digits: int = 2) -> Column:
    """Round the double's exact value to ``digits`` decimals, halves to even."""
    text = F.regexp_replace(F.format_number(c.cast("double"), digits), ",", "")
    return text.try_cast("double")


def round_scaled(c: Column, digits: int) -> Column:
    """``rint(c * 10**digits) / 10**digits`` in doubles."""
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)
