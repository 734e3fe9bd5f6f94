"""Declared schemas of the stored tables and the derived relations."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    "date", "timestamp", "temp", "humidity", "pressure", "cloudiness", "wind_speed",
    "wind_deg", "rain_1h", "snow_1h", "weather_main", "weather_description", "ingested_at",
]

# The loader's thirteen raw columns, all nullable, plus the station key.
RAW_FIELDS = [
    T.StructField("station_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("pressure", T.LongType()),
    T.StructField("cloudiness", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.LongType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
]
RAW_SCHEMA = T.StructType(RAW_FIELDS)
RAW_ALL_COLUMNS = [f.name for f in RAW_FIELDS]

INTEGER_RAW_COLUMNS = ["timestamp", "humidity", "pressure", "cloudiness", "wind_deg"]
DOUBLE_RAW_COLUMNS = ["temp", "wind_speed", "rain_1h", "snow_1h"]
TEXT_RAW_COLUMNS = ["weather_main", "weather_description"]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("target_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("utc_offset_min", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

PENDING_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])

# Raw column -> staged column, in staged order.
STAGED_RENAMES = [
    ("date", "weather_date"),
    ("temp", "temp_celsius"),
    ("humidity", "humidity"),
    ("pressure", "pressure"),
    ("cloudiness", "cloudiness"),
    ("wind_speed", "wind_speed"),
    ("wind_deg", "wind_direction_in_degrees"),
    ("rain_1h", "rain_mm"),
    ("snow_1h", "snow_mm"),
    ("weather_main", "weather_condition"),
    ("weather_description", "weather_description"),
]
STAGED_COLUMNS = ["station_id"] + [s for _, s in STAGED_RENAMES] + ["dns_rank"]
ENRICHED_COLUMNS = STAGED_COLUMNS + ["wind_direction_category", "season"]

# The nine monthly and seasonal measures: (output, aggregate, staged input, rounded).
MEASURES = [
    ("avg_temperature_c", "avg", "temp_celsius", True),
    ("avg_humidity", "avg", "humidity", True),
    ("avg_pressure", "avg", "pressure", True),
    ("avg_cloudiness", "avg", "cloudiness", True),
    ("avg_windspeed", "avg", "wind_speed", True),
    ("avg_rain_mm", "avg", "rain_mm", True),
    ("total_rain_mm", "sum", "rain_mm", True),
    ("avg_snow_mm", "avg", "snow_mm", True),
    ("total_snow_mm", "sum", "snow_mm", False),
]

# The seven trailing-mean measures: (suffix, staged input, rounded).
ROLLING_MEASURES = [
    ("temp", "temp_celsius", True),
    ("humidity", "humidity", False),
    ("pressure", "pressure", True),
    ("cloudiness", "cloudiness", True),
    ("windspeed", "wind_speed", True),
    ("rain", "rain_mm", True),
    ("snow", "snow_mm", False),
]


def same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names and types agree field by field; nullability is ignored."""
    if len(actual.fields) != len(expected.fields):
        return False
    return all(a.name == e.name and a.dataType.simpleString() == e.dataType.simpleString()
               for a, e in zip(actual.fields, expected.fields))
