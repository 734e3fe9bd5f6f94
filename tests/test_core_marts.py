"""Staging, enrichment and the grouped marts against the reference SQL."""

import pytest

from cirrus import jobs
from cirrus.operators import marts, staging
from tests.compare import assert_same_rows

CASES = [
    ("staged_observations", staging.STAGED_OBSERVATIONS_SQL),
    ("monthly_stats", marts.MONTHLY_STATS_SQL),
    ("seasonal_stats", marts.SEASONAL_STATS_SQL),
    ("condition_counts", marts.CONDITION_COUNTS_SQL),
    ("wind_counts", marts.WIND_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf), sql, sf, enriched=jobs.enriched_observations(spark, sf))


def test_enrichment_of_rows_worked_out_by_hand(spark):
    cases = [(0, "2024-01-31", "north", "winter"), (22, "2024-02-29", "north", "winter"),
             (23, "2024-03-01", "northeast", "spring"), (67, "2024-05-31", "northeast", "spring"),
             (68, "2024-06-01", "east", "summer"), (113, "2024-08-31", "southeast", "summer"),
             (158, "2024-09-01", "south", "fall"), (203, "2024-11-30", "southwest", "fall"),
             (248, "2024-12-01", "west", "winter"), (293, "2024-04-15", "northwest", "spring"),
             (337, "2024-07-15", "northwest", "summer"), (338, "2024-10-15", "north", "fall"),
             (360, None, "north", None), (361, None, "unknown", None), (-1, None, "unknown", None),
             (None, "2024-01-01", "unknown", "winter")]
    rows = spark.createDataFrame([(deg, day) for deg, day, _, _ in cases], "d long, day string").selectExpr(
        "d AS wind_direction_in_degrees", "CAST(day AS DATE) AS weather_date")
    got = [(r.wind_direction_in_degrees, r.weather_date and r.weather_date.isoformat(), r.wind_direction_category,
            r.season) for r in staging.enrich(rows).collect()]
    assert sorted(got, key=repr) == sorted(cases, key=repr)


def test_monthly_order_newest_first(spark, sf):
    months = [r.year_month for r in jobs.monthly_stats(spark, sf).collect()]
    dated = [m for m in months if m is not None]
    assert dated == sorted(dated, reverse=True)
    assert all(m is None for m in months[len(dated):])


def test_condition_counts_order(spark, sf):
    rows = jobs.condition_counts(spark, sf).collect()
    keys = [((r.year_month or ""), r.occurrence_count) for r in rows if r.year_month]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1]), reverse=True)
