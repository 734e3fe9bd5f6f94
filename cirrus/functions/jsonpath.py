"""JSON helpers on Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; the helpers below read typed values and
classify JSON types without a Python round trip. Variant paths keep absent and null
apart: an absent key is SQL NULL, an explicit JSON null is a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole_json(text: Column) -> Column:
    """The variant that ``text`` is as a whole; NULL when anything but white space follows it.

    The parser stops after the first value, so the text is parsed as the first of two array
    elements, and the second must still be the marker.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]')))
    second = F.try_variant_get(pair, "$[1]", "string")
    return F.when((second == "end of text") & node(pair, "$[2]").isNull(), node(pair, "$[0]"))


def node(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$``-rooted), SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


# Leading word of ``schema_of_variant`` -> JSON type; any other numeric type is "number".
_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
          "VOID": "null", "BIGINT": "integer"}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])


def json_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, boolean, null, integer or number.

    An integer is a number written without fraction or exponent; SQL NULL (absent)
    stays NULL. The variant's schema is derived once per value.
    """
    head = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(F.element_at(_kind_map(), head), F.lit("number")))


def is_number_kind(kind: Column) -> Column:
    return kind.isin("integer", "number")
