"""Rounding and display labels.

Reports round from the exact binary value of a double with ties to even,
as Python's ``round`` and ``format`` do. ``format_number`` with a pattern
uses ``java.text.DecimalFormat``, which rounds the exact binary value
half-even, so it is the building block for one-decimal rounding; Spark's
``round``/``bround`` on doubles round a shortest decimal rendering instead
and disagree on values such as 0.15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_decimal_text(c) -> Column:
    """Text of the value rounded to one decimal, e.g. ``22.25 -> '22.2'``."""
    return F.call_function("format_number", _col(c), F.lit("0.0"))


def round_one_decimal(c) -> Column:
    """Double rounded to one decimal, ties to even on the exact value; an infinite one stays."""
    c = _col(c)
    return F.when(F.abs(c) < float("inf"), one_decimal_text(c).try_cast("double")).otherwise(c)


def whole_number_text(c) -> Column:
    """Text of the value rounded to an integer, ties to even."""
    return F.call_function("format_number", _col(c), F.lit("0"))


def round_whole(c) -> Column:
    """Double rounded to the nearest integer, ties to even (exact)."""
    return F.rint(_col(c))


def celsius_label(c) -> Column:
    """``'31.0 °C'``; NULL for NULL."""
    return F.concat(one_decimal_text(c), F.lit(" °C"))
