"""Load runs, past reports and return levels against SQL and plain versions."""

import datetime as dt
import math

import numpy as np
import pytest

from cirrus import jobs
from cirrus.operators import reports, return_levels
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [("monthly_reports_as_of", reports.MONTHLY_REPORTS_AS_OF_SQL)])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("k", [-0.4, 0.0, 0.3, 2.0])
def test_levels_of_a_known_distribution(k):
    """L-moments of extreme-value distributions with location 10 and scale 3, by numerical integration."""
    p = (np.arange(2_000_000) + 0.5) / 2_000_000
    y = -np.log(p)
    x = 10 + 3 * ((1 - y**k) / k if k else -np.log(y))
    l1, l2, l3 = x.mean(), (x * (2 * p - 1)).mean(), (x * (6 * p * p - 6 * p + 1)).mean()
    got = return_levels.extreme_levels(*(np.array([v]) for v in (l1, l2, l3)), (10, 50))[0]
    for level, n in zip(got, (10, 50), strict=True):
        t = -math.log(1 - 1 / n)
        assert level == pytest.approx(10 + 3 * ((1 - t**k) / k if k else -math.log(t)), rel=0.003)


def test_years_are_counted_back_from_the_newest_reading(spark):
    """Made-up readings, ten to a year: 3 left over, then yearly maxima 5, 1, 2, 3, 8 and 4."""
    maxima = [5, 1, 2, 3, 8, 4]
    readings = {1: [99.0] * 3 + [m - i / 10 for m in maxima for i in range(10)],
                2: [1.0] * 60, 3: [1.0] * 59 + [2.0], 4: [1.0] * 9}
    df = spark.createDataFrame([(s, dt.date(2020, 1, 1) + dt.timedelta(i), r) for s, rs in readings.items() for i, r in enumerate(rs)],
                               "station_id long, weather_date date, rain_mm double")
    got = {r.station_id: r for r in return_levels.rain_return_levels(df, year=10).collect()}
    assert (got[1].years, got[1].highest_mm) == (6, 8.0) and 5 < got[1].level_10y_mm < got[1].level_50y_mm
    assert [tuple(got[s])[1:] for s in (2, 3, 4)] == [(6, 1.0, None, None), (6, 2.0, None, None), (0, None, None, None)]
