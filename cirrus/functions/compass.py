"""Eight-sector compass classification of wind directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sector names with their inclusive degree bounds, checked in this order; the first
# match wins, so a shared bound such as 22.5 belongs to the earlier sector. North is
# listed with both of its arcs.
COMPASS_SECTORS = [
    ("north", [(337.5, 360.0), (0.0, 22.5)]),
    ("northeast", [(22.5, 67.5)]),
    ("east", [(67.5, 112.5)]),
    ("southeast", [(112.5, 157.5)]),
    ("south", [(157.5, 202.5)]),
    ("southwest", [(202.5, 247.5)]),
    ("west", [(247.5, 292.5)]),
    ("northwest", [(292.5, 337.5)]),
]
UNKNOWN_SECTOR = "unknown"


def wind_sector(degrees: Column | str) -> Column:
    """Compass sector of a direction in degrees; ``unknown`` for null or out of 0..360.

    Out-of-range readings are not wrapped: -1 and 361 are ``unknown``.
    """
    d = (F.col(degrees) if isinstance(degrees, str) else degrees).cast("double")
    expr = None
    for name, arcs in COMPASS_SECTORS:
        cond = None
        for lo, hi in arcs:
            c = d.between(lo, hi)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_SECTOR))
