"""Wind direction in degrees to a 16-point compass label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 16 compass points, clockwise from north, as the stored tables spell them.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def compass(deg) -> Column:
    """Label at index ``round(deg / 22.5) mod 16`` (always non-negative).

    ``deg`` is an integer column; NULL gives NULL. Integer degrees never
    fall on a rounding tie, so half-even and half-up agree.
    """
    deg = F.col(deg) if isinstance(deg, str) else deg
    index = F.pmod(F.rint(deg.cast("double") / F.lit(22.5)).cast("bigint"), F.lit(16))
    labels = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    return F.get(labels, index.cast("int"))
