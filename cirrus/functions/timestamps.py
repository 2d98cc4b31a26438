"""Reading run stamps and dates written as text by the old single-file store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with an offset, microseconds optional: 2026-07-01T12:27:59.593175+00:00
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Plain UTC stamp: 2026-07-01 12:27:59
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_stamp(c) -> Column:
    """Stamp text in either stored form to a timestamp; NULL if neither.

    The plain form carries no offset and is UTC; an explicit ``+00:00`` is
    appended so that the result never depends on the session time zone.
    """
    c = _col(c)
    iso = F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN))
    plain = F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(PLAIN_PATTERN))
    return F.when(c.contains("T"), iso).otherwise(plain)


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it is a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))


def day_number(c) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(_col(c))


def clock_minutes(c) -> Column:
    """``'hh:mm AM'``/``'hh:mm PM'`` text to minutes after midnight; else NULL.

    12-hour clock: ``12:xx AM`` is just after midnight, ``12:xx PM`` just
    after noon.
    """
    c = _col(c)
    pattern = r"^(0[1-9]|1[0-2]):([0-5][0-9]) (AM|PM)$"
    hour = F.regexp_extract(c, pattern, 1).cast("int")
    minute = F.regexp_extract(c, pattern, 2).cast("int")
    half = F.regexp_extract(c, pattern, 3)
    hour24 = F.pmod(hour, F.lit(12)) + F.when(half == "PM", F.lit(12)).otherwise(F.lit(0))
    return F.when(c.rlike(pattern), hour24 * 60 + minute).cast("int")
