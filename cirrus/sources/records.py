"""Landed files of flat JSON records: validation per line and typed, all-or-nothing loads.

A line is valid when it is one JSON object whose keys are among the 13 raw names, with a
real ``YYYY-MM-DD`` date, integral numbers in the five integer columns, numbers in the
four double columns, strings in the two text columns and an ISO-8601 ``ingested_at``
carrying a zone offset or ``Z``. Missing keys and JSON nulls give nulls. A file
(``batch_id``) loads only when every line is valid.

Validation uses VARIANT kinds (strict JSON types); typing of the valid lines uses
``from_json`` with the declared raw schema. The per-file verdict is a combining
aggregate joined back on ``batch_id``; with adaptive execution a very large file is
split across tasks by the skew-join handling rather than read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.jsonpath import json_kind, node, parse_whole_json
from cirrus.schemas import (
    DOUBLE_RAW_COLUMNS, INTEGER_RAW_COLUMNS, RAW_COLUMNS, RAW_FIELDS, TEXT_RAW_COLUMNS,
)
from cirrus.functions.text import trim_unicode

LINE_REASONS = ["empty", "not_json", "unknown_key", "bad_date", "bad_type"]
RECORD_SCHEMA = T.StructType([f for f in RAW_FIELDS if f.name != "station_id"])

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time with a mandatory zone: Z or a +hh:mm / +hhmm / +hh offset.
_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def _ok(kind: Column, allowed: tuple[str, ...]) -> Column:
    return kind.isNull() | kind.isin(*allowed)


def check_lines(records: DataFrame) -> DataFrame:
    """Records with ``reason``: the first rule a line breaks, null when valid."""
    df = records.withColumn("_v", parse_whole_json(F.col("record")))
    df = df.withColumns({
        "_is_obj": F.col("_v").isNotNull() & F.col("record").rlike(r"^\s*\{"),
        "_keys": F.map_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")),
        "_date": node(F.col("_v"), "$.date"),
        "_ing": node(F.col("_v"), "$.ingested_at"),
        **{f"_n_{c}": node(F.col("_v"), f"$.{c}")
           for c in INTEGER_RAW_COLUMNS + DOUBLE_RAW_COLUMNS + TEXT_RAW_COLUMNS},
    })
    kinds = {f"_k_{c}": json_kind(F.col(f"_n_{c}"))
             for c in INTEGER_RAW_COLUMNS + DOUBLE_RAW_COLUMNS + TEXT_RAW_COLUMNS}
    kinds["_k_date"] = json_kind(F.col("_date"))
    kinds["_k_ing"] = json_kind(F.col("_ing"))
    kinds["_date_s"] = F.try_variant_get(F.col("_date"), "$", "string")
    kinds["_ing_s"] = F.try_variant_get(F.col("_ing"), "$", "string")
    df = df.withColumns(kinds)

    unknown = F.exists("_keys", lambda k: ~k.isin(*RAW_COLUMNS))
    date_ok = (_ok(F.col("_k_date"), ("null",))
               | ((F.col("_k_date") == "string") & F.col("_date_s").rlike(_DATE_TEXT)
                  & F.try_to_date(F.col("_date_s"), "yyyy-MM-dd").isNotNull()))
    types_ok = F.lit(True)
    for c in INTEGER_RAW_COLUMNS:
        types_ok = types_ok & _ok(F.col(f"_k_{c}"), ("integer", "null"))
    for c in DOUBLE_RAW_COLUMNS:
        types_ok = types_ok & _ok(F.col(f"_k_{c}"), ("integer", "number", "null"))
    for c in TEXT_RAW_COLUMNS:
        types_ok = types_ok & _ok(F.col(f"_k_{c}"), ("string", "null"))
    instant_ok = (_ok(F.col("_k_ing"), ("null",))
                  | ((F.col("_k_ing") == "string") & F.col("_ing_s").rlike(_ISO_INSTANT)
                     & F.try_to_timestamp(F.col("_ing_s")).isNotNull()))
    reason = (F.when(F.coalesce(trim_unicode("record"), F.lit("")) == "", F.lit("empty"))
              .when(~F.col("_is_obj"), F.lit("not_json"))
              .when(unknown, F.lit("unknown_key"))
              .when(~date_ok, F.lit("bad_date"))
              .when(~(types_ok & instant_ok), F.lit("bad_type")))
    return df.withColumn("reason", reason).select(*records.columns, "reason")


def batch_check(checked: DataFrame) -> DataFrame:
    """One row per file: lines, invalid lines, the first invalid line and its reason."""
    first_bad = F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason")))
    return (checked.groupBy("batch_id")
            .agg(F.max("station_id").alias("station_id"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count("reason").cast("long").alias("invalid_lines"),
                 first_bad.alias("_first"))
            .select("batch_id", "station_id", "lines", "invalid_lines",
                    F.col("_first.line_no").alias("first_invalid_line"),
                    F.col("_first.reason").alias("reason"),
                    (F.col("invalid_lines") == 0).alias("loadable")))


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed observation columns of valid lines, via ``from_json`` with the raw schema."""
    parsed = F.from_json("record", RECORD_SCHEMA)
    return (lines.withColumn("_r", parsed)
            .select("batch_id", "line_no", "station_id",
                    *[F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS]))


def load_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of loadable files, per-file check) for a set of landed records."""
    checked = check_lines(records)
    verdict = batch_check(checked)
    loadable = verdict.where("loadable").select("batch_id")
    rows = typed_rows(checked.join(loadable, "batch_id", "left_semi"))
    return rows, verdict


def pending_batch_check(records: DataFrame) -> DataFrame:
    return batch_check(check_lines(records))


def typed_json_load(records: DataFrame) -> DataFrame:
    return load_records(records)[0]
