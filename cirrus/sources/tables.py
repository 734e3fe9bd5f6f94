"""Readers for the four stored tables, always with their declared schemas.

Each reader first compares the stored file schema with the declared one (a footer read
on the driver) and fails on a mismatch; the scan itself then uses the declared schema,
so column pruning and filter pushdown reach Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.plans.storage import FileSystem
from cirrus.schemas import PENDING_SCHEMA, RAW_SCHEMA, RESPONSE_SCHEMA, STATION_SCHEMA, same_columns
from cirrus.session import read_in_small_parts, shuffle_in_small_parts, use_utc

TABLE_SCHEMAS = {
    "weather_raw": RAW_SCHEMA,
    "responses": RESPONSE_SCHEMA,
    "stations": STATION_SCHEMA,
    "pending_records": PENDING_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table or batch does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_glob(data_dir: str, name: str) -> str:
    """Files landed for a table in a data folder (``<name>*.parquet``), for file streams."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if the files disagree with it."""
    read_in_small_parts(use_utc(spark))
    stored = spark.read.parquet(path).schema
    if not same_columns(stored, schema):
        raise SchemaMismatch(f"{path}: stored schema {stored.simpleString()} "
                             f"differs from declared {schema.simpleString()}")
    shuffle_in_small_parts(spark, FileSystem(spark, path).size(path))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables by name from a data folder."""
    return read_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_raw")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pending_records")
