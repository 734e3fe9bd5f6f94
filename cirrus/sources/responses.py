"""Landed service responses: acceptance, rejection reasons and flattening.

Each body is parsed once into a VARIANT (``try_parse_json``; truncated or invalid JSON
gives NULL). The first observation ``d`` is read with variant paths, which keep an absent
key (SQL NULL) apart from an explicit JSON null (a variant null). Everything stays in
JVM expressions, so flattening is a single narrow ``select`` with no shuffle.

Reasons, first that applies:

1. ``no_response``: no status arrived.
2. ``http_error``: status other than 200.
3. ``invalid_json``: body missing, not JSON, or not an object.
4. ``no_data``: ``data`` absent, not an array, empty, or its first element not an object.
5. ``no_condition``: ``d.weather`` absent, not an array, empty, or its first element not
   an object with both ``main`` and ``description``.
6. ``bad_precipitation``: ``rain`` or ``snow`` present but not an object, or its ``1h``
   neither absent, a number nor null.
7. ``bad_type``: a measurement of the wrong JSON type; humidity, pressure, clouds and
   wind_deg must be integers, temp and wind_speed numbers; null is allowed.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.functions.calendar import utc_date
from cirrus.functions.jsonpath import json_kind, node, parse_whole_json

REASONS = ["no_response", "http_error", "invalid_json", "no_data", "no_condition",
           "bad_precipitation", "bad_type"]

# Measurement keys of an observation and their raw column, type and JSON requirement.
MEASUREMENTS = [
    ("temp", "temp", "double", "number"),
    ("humidity", "humidity", "bigint", "integer"),
    ("pressure", "pressure", "bigint", "integer"),
    ("clouds", "cloudiness", "bigint", "integer"),
    ("wind_speed", "wind_speed", "double", "number"),
    ("wind_deg", "wind_deg", "bigint", "integer"),
]
PRECIPITATION = [("rain", "rain_1h"), ("snow", "snow_1h")]


def _allowed(kind: Column, need: str) -> Column:
    ok = kind.isin("integer", "null") if need == "integer" else kind.isin("integer", "number", "null")
    return kind.isNull() | ok


def _precip_ok(name: str) -> Column:
    kind, hour_kind = F.col(f"_k_{name}"), F.col(f"_k_{name}_1h")
    return kind.isNull() | ((kind == "object") &
                            (hour_kind.isNull() | hour_kind.isin("integer", "number", "null")))


def _precip_value(obj: Column) -> Column:
    """``1h`` as double; 0.0 when the object or its ``1h`` is absent, null when null."""
    hour = node(obj, "$['1h']")
    return F.when(hour.isNull(), F.lit(0.0)).otherwise(F.try_variant_get(hour, "$", "double"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``reason`` (null when accepted) and the parsed first observation.

    Parsing happens in stages of plain columns (the variant, its parts, then their JSON
    kinds) so each expression stays small and whole-stage code generation applies.
    """
    parsed = responses.withColumn("_v", parse_whole_json(F.col("body")))
    parsed = parsed.withColumns({
        # A parsed body is an object exactly when its first non-blank character is "{".
        "_k_root": F.when(F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*\{"),
                          F.lit("object")),
        "_data": node(F.col("_v"), "$.data"),
        "_d": node(F.col("_v"), "$.data[0]"),
    })
    parsed = parsed.withColumns({
        "_w": node(F.col("_d"), "$.weather"),
        "_w0": node(F.col("_d"), "$.weather[0]"),
        "_rain": node(F.col("_d"), "$.rain"),
        "_snow": node(F.col("_d"), "$.snow"),
        **{f"_m_{key}": node(F.col("_d"), f"$.{key}") for key, _, _, _ in MEASUREMENTS},
    })
    kinds = {
        "_k_data": json_kind(F.col("_data")),
        "_k_d": json_kind(F.col("_d")),
        "_k_w": json_kind(F.col("_w")),
        "_k_w0": json_kind(F.col("_w0")),
        "_has_main": node(F.col("_w0"), "$.main").isNotNull(),
        "_has_description": node(F.col("_w0"), "$.description").isNotNull(),
    }
    for name in ("rain", "snow"):
        kinds[f"_k_{name}"] = json_kind(F.col(f"_{name}"))
        kinds[f"_k_{name}_1h"] = json_kind(node(F.col(f"_{name}"), "$['1h']"))
    for key, _, _, _ in MEASUREMENTS:
        kinds[f"_k_m_{key}"] = json_kind(F.col(f"_m_{key}"))
    parsed = parsed.withColumns(kinds)
    condition_ok = ((F.col("_k_w") == "array") & (F.col("_k_w0") == "object")
                    & F.col("_has_main") & F.col("_has_description"))
    types_ok = None
    for key, _, _, need in MEASUREMENTS:
        c = _allowed(F.col(f"_k_m_{key}"), need)
        types_ok = c if types_ok is None else (types_ok & c)
    reason = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
              .when(F.col("http_status") != 200, F.lit("http_error"))
              .when(F.col("_k_root").isNull(), F.lit("invalid_json"))
              .when(~F.coalesce((F.col("_k_data") == "array") & (F.col("_k_d") == "object"),
                                F.lit(False)), F.lit("no_data"))
              .when(~F.coalesce(condition_ok, F.lit(False)), F.lit("no_condition"))
              .when(~(_precip_ok("rain") & _precip_ok("snow")), F.lit("bad_precipitation"))
              .when(~types_ok, F.lit("bad_type")))
    # Count parsed responses as an observed metric. The observation point also keeps
    # Catalyst from copying the parsing expressions into later filters on ``reason``,
    # so each body is parsed once.
    return (parsed.withColumn("reason", reason)
            .observe(f"responses_parsed_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("responses")))


def flatten(parsed: DataFrame, now, keep: list[str] | None = None) -> DataFrame:
    """Accepted responses as raw observation rows keyed by ``response_id``.

    ``date`` and ``timestamp`` come from the requested instant; measurements from the
    first observation; precipitation 0.0 when absent; ``ingested_at`` is the batch clock.
    """
    accepted = parsed.where(F.col("reason").isNull())
    cols = [
        "response_id", "station_id",
        utc_date("target_ts").alias("date"),
        F.unix_seconds("target_ts").alias("timestamp"),
    ]
    by_raw = {raw: F.try_variant_get(F.col(f"_m_{key}"), "$", typ).alias(raw)
              for key, raw, typ, _ in MEASUREMENTS}
    cols += [by_raw["temp"], by_raw["humidity"], by_raw["pressure"], by_raw["cloudiness"],
             by_raw["wind_speed"], by_raw["wind_deg"]]
    cols += [_precip_value(F.col("_rain")).alias("rain_1h"),
             _precip_value(F.col("_snow")).alias("snow_1h")]
    cols += [F.try_variant_get(F.col("_w0"), "$.main", "string").alias("weather_main"),
             F.try_variant_get(F.col("_w0"), "$.description", "string").alias("weather_description"),
             F.lit(now).cast("timestamp").alias("ingested_at")]
    return accepted.select(*cols, *(keep or []))


def flatten_responses(responses: DataFrame, now) -> DataFrame:
    return flatten(parse_responses(responses), now)


def rejected_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every response that cannot become an observation, with its first reason."""
    cols = ["response_id", "station_id", "target_ts", "http_status", "reason"]
    if keep_body:
        cols += ["body", "received_at"]
    return parse_responses(responses).where(F.col("reason").isNotNull()).select(*cols)


def reject_reason_counts(responses: DataFrame) -> DataFrame:
    """Rejected responses per station and reason, with distinct target days."""
    rej = parse_responses(responses).where(F.col("reason").isNotNull())
    return (rej.groupBy("station_id", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("responses"),
                 F.count_distinct(utc_date("target_ts")).cast("long").alias("days"),
                 F.max("received_at").alias("last_received_at")))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Landings per station and status (null status is its own group)."""
    return (responses.groupBy("station_id", "http_status")
            .agg(F.count(F.lit(1)).cast("long").alias("responses"),
                 F.count_distinct(utc_date("target_ts")).cast("long").alias("days"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def _unique_keys(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("an object repeats a key")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_KIND_OF = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number",
            type(None): "null"}


def body_fields(body: str | None) -> Counter:
    """How often each (path, JSON type) occurs in a document; empty unless it is one JSON object.

    Object keys are joined with '.', elements of an array share its path and '[]'. An integer
    is a number written without fraction or exponent, of any length.
    """
    found: Counter = Counter()
    try:
        document = json.loads(body or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0,
                              parse_constant=_no_constant, object_pairs_hook=_unique_keys)
    except ValueError:
        return found
    open_ = [("", document)] if isinstance(document, dict) else []
    while open_:
        path, value = open_.pop()
        found[path, _KIND_OF[type(value)]] += 1
        if isinstance(value, dict):
            open_ += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def body_field_profile(responses: DataFrame) -> DataFrame:
    """Which paths and JSON types occur in the response bodies, and how often.

    Each task visits every value of its documents, however deep, and adds up what it finds;
    the tasks' sums are then added by path and type.
    """
    def visit(batches):
        for batch in batches:
            documents: Counter = Counter()
            occurrences: Counter = Counter()
            for body in batch.column(0).to_pylist():
                found = body_fields(body)
                occurrences.update(found)
                documents.update(found.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in documents], pa.string()), pa.array([k for _, k in documents], pa.string()),
                 pa.array(documents.values(), pa.int64()), pa.array([occurrences[k] for k in documents], pa.int64())],
                names=["path", "json_type", "documents", "occurrences"])

    found = responses.select("body").mapInArrow(
        visit, "path string, json_type string, documents bigint, occurrences bigint")
    return found.groupBy("path", "json_type").agg(F.sum("documents").alias("documents"),
                                                  F.sum("occurrences").alias("occurrences"))


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
RESPONSE_SCAN_SQL = """
SELECT response_id, station_id, target_ts, CAST(target_ts AS DATE) AS target_date, http_status, body,
       received_at
FROM responses
"""

RESPONSE_STATUS_SUMMARY_SQL = """
SELECT station_id, http_status, count(*) AS responses, count(DISTINCT CAST(target_ts AS DATE)) AS days,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM responses GROUP BY station_id, http_status
"""
