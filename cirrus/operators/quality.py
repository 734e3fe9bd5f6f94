"""Data checks on the raw log: the two declared source tests and a column profile.

Each check returns its violations as a DataFrame; an empty result passes. Only counts
ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.schemas import RAW_ALL_COLUMNS


def not_null_violations(raw: DataFrame, column: str = "date") -> DataFrame:
    """Raw rows whose ``column`` is null, repeats included."""
    return raw.where(F.col(column).isNull())


def unique_violations(raw: DataFrame, column: str = "date",
                      keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Keys stored more than once, checked before any deduplication.

    Nulls are left to the not-null test. A combining aggregate: repeats of a hot key
    collapse to one partial count per map task.
    """
    return (raw.where(F.col(column).isNotNull())
            .groupBy(*keys, column)
            .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
            .where(F.col("n_records") > 1))


def source_tests(raw: DataFrame) -> DataFrame:
    """The not-null and unique tests on the raw date, each with failures and pass/fail."""
    nn = (not_null_violations(raw).agg(F.count(F.lit(1)).alias("failures"))
          .select(F.lit("not_null_date").alias("test_name"), "failures"))
    uq = (unique_violations(raw).agg(F.count(F.lit(1)).alias("failures"))
          .select(F.lit("unique_date").alias("test_name"), "failures"))
    return (nn.unionByName(uq)
            .select("test_name", F.col("failures").cast("long"),
                    F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))


def column_profile(df: DataFrame, columns: list[str] | None = None,
                   rsd: float = 0.01) -> DataFrame:
    """Per column: exact nulls and non-nulls, approximate distinct non-null values.

    The columns are unpivoted to (column name, 64-bit hash of the value) so one
    HyperLogLog++ sketch per column is merged across tasks; no column's values are
    shuffled, and the aggregation buffer stays small whatever the number of columns.
    """
    columns = columns or df.columns
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in columns]))
    prof = (df.select(cells.alias("cell")).select("cell.*")
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("h").alias("non_nulls"),
                 F.approx_count_distinct("h", rsd).alias("approx_distinct")))
    return prof.select(
        "column_name",
        (F.col("rows") - F.col("non_nulls")).cast("long").alias("nulls"),
        F.col("non_nulls").cast("long"),
        F.col("approx_distinct").cast("double"),
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    return column_profile(raw, RAW_ALL_COLUMNS, rsd=0.01)


# Reference SQL (DuckDB dialect), used by the tests against an independent engine.
NOT_NULL_VIOLATIONS_SQL = "SELECT * FROM weather_raw WHERE date IS NULL"

UNIQUE_VIOLATIONS_SQL = """
SELECT station_id, date, count(*) AS n_records FROM weather_raw
WHERE date IS NOT NULL GROUP BY station_id, date HAVING count(*) > 1
"""

SOURCE_TESTS_SQL = f"""
WITH t AS (
  SELECT 'not_null_date' AS test_name, (SELECT count(*) FROM weather_raw WHERE date IS NULL) AS failures
  UNION ALL
  SELECT 'unique_date', (SELECT count(*) FROM ({UNIQUE_VIOLATIONS_SQL}))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""
