"""Text normalisation for free-text condition labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes, so no-break and other Unicode spaces count as space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove white space (Unicode definition) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def collapse_spaces(c: Column | str) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(_col(c), _INNER_SPACE, " ")


def normalize_label(c: Column | str, collapse_inner: bool = False) -> Column:
    """Trimmed, Unicode lower-cased label; optionally with inner spaces collapsed."""
    out = F.lower(trim_unicode(c))
    return collapse_spaces(out) if collapse_inner else out
