"""Date expressions: month labels, seasons and day numbers (UTC session assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column | str) -> Column:
    """``yyyy-MM`` label of a date; null stays null."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def meteorological_season(date_col: Column | str) -> Column:
    """Dec-Feb winter, Mar-May spring, Jun-Aug summer, Sep-Nov fall; null for a null date.

    December stays in its own calendar year, so a yearly grouping joins it with the
    January and February before it.
    """
    m = F.month(F.col(date_col) if isinstance(date_col, str) else date_col)
    return (F.when(m.isin(12, 1, 2), F.lit("winter"))
            .when(m.isin(3, 4, 5), F.lit("spring"))
            .when(m.isin(6, 7, 8), F.lit("summer"))
            .when(m.isin(9, 10, 11), F.lit("fall")))


def utc_date(ts_col: Column | str) -> Column:
    """Calendar date of an instant in the (UTC) session zone."""
    return F.to_date(F.col(ts_col) if isinstance(ts_col, str) else ts_col)


def days_since_epoch(date_col: Column | str) -> Column:
    """Whole days since 1970-01-01, for day arithmetic and range frames."""
    return F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col)
