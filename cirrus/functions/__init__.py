"""Column expressions used inside the table operators (all JVM-side, no Python UDFs)."""

from cirrus.functions.calendar import (
    days_since_epoch, meteorological_season, month_label, utc_date,
)
from cirrus.functions.compass import COMPASS_SECTORS, wind_sector
from cirrus.functions.text import collapse_spaces, normalize_label, trim_unicode

__all__ = [
    "COMPASS_SECTORS", "collapse_spaces", "days_since_epoch", "meteorological_season",
    "month_label", "normalize_label", "trim_unicode", "utc_date", "wind_sector",
]
