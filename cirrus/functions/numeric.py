"""Rounded aggregates.

Means that are reported rounded are computed in decimal arithmetic: the stored readings
have few decimals, so the decimal sum is exact and a true half-way mean (say 16.795)
rounds half away from zero as written, instead of drifting below the tie in binary.
Readings that no such decimal holds (NaN, infinite or beyond 14 digits before the point) are
left to double arithmetic, and so is every aggregate that contains one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(24,10)"


def exact(c: Column | str) -> Column:
    """The value as a decimal; null if it doesn't fit."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(EXACT)


def rounded_aggregate(aggregate: Callable[[Column], Column], c: str) -> Column:
    """A sum or mean rounded to 2 places, exact if all values allow it."""
    unfit = F.bool_or(F.col(c).isNotNull() & exact(c).isNull())
    return F.when(unfit, F.round(aggregate(F.col(c).cast("double")), 2)).otherwise(round2(aggregate(exact(c))))


def round2(value: Column) -> Column:
    """Round to 2 places, half away from zero, returned as double."""
    return F.round(value, 2).cast("double")
