"""Lenient text-to-number coercion and text normalisation as column expressions.

The weather API writes every value as a JSON string. A value that is not
clean number text becomes NULL instead of failing the job. The accepted
forms are spelled out as regular expressions so that Spark's own, more
lenient casts (which take ``1d``, ``0x1p3`` or ``Infinity``) never decide
what counts as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional surrounding white space, optional sign, ASCII digits
# with an optional fraction and an optional exponent ("1e3", " 12 ", "-0.5").
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Integer text: optional surrounding white space, optional sign, ASCII digits.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def to_decimal(c) -> Column:
    """Decimal text to double; NULL for NULL or anything else.

    The pattern decides what is a number; Spark's cast then trims the
    surrounding white space itself.
    """
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def to_integer(c) -> Column:
    """Integer text to bigint; NULL for NULL, fractions, exponents or overflow."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def normalise_description(c) -> Column:
    """Trim, collapse inner white space to one space and lowercase (Unicode)."""
    c = _col(c)
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))


def fold_name(c) -> Column:
    """City-name key for case and surrounding-space insensitive matching."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
