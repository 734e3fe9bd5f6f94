"""Means over readings that no decimal holds equal plain double arithmetic. All readings are made up for the test."""

import datetime as dt
import math

import numpy as np
import pytest

from cirrus.operators import marts, rolling, staging
from cirrus.schemas import RAW_SCHEMA

DAYS = 60
ODD = {3: math.nan, 20: math.inf, 21: 1e15, 40: -math.inf, 41: 1.5e300, 42: math.inf, 58: -1e15}


def _raw(spark, odd):
    rows = []
    for d in range(DAYS):
        t = odd.get(d, None if d % 7 == 5 else 16.79 + d / 100)
        rows.append((1, dt.date(2024, 1, 1) + dt.timedelta(d), 0, t, 10**17 if d == 30 and odd else d, 1000, 50, t, 90, t, t,
                     "Rain", "rain", dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _mean(values):
    values = np.array([v for v in values if v is not None], float)
    with np.errstate(invalid="ignore"):
        return values.sum() / len(values)


def _same(got, want, rounded):
    if math.isfinite(want):
        assert got == pytest.approx(want, rel=1e-12, abs=0.0051 if rounded else 1e-9)
    else:
        assert got == want or math.isnan(got) and math.isnan(want)


@pytest.mark.parametrize("odd", [ODD, {}, {2: 1e15}])
def test_trailing_means(spark, odd):
    enriched = staging.enriched_observations(_raw(spark, odd))
    days = sorted(enriched.collect(), key=lambda r: r.weather_date)
    for i, r in enumerate(sorted(rolling.rolling_means(enriched).collect(), key=lambda r: r.weather_date)):
        for n in (7, 30):
            frame = days[max(0, i + 1 - n):i + 1]
            _same(r[f"rolling_{n}day_avg_temp"], _mean([x.temp_celsius for x in frame]), True)
            _same(r[f"rolling_{n}day_avg_snow"], _mean([x.snow_mm for x in frame]), False)
            _same(r[f"rolling_{n}day_avg_humidity"], _mean([x.humidity for x in frame]), False)


@pytest.mark.parametrize("build", [marts.monthly_stats, marts.seasonal_stats])
def test_period_means(spark, build):
    enriched = staging.enriched_observations(_raw(spark, ODD))
    days = enriched.collect()
    for r in build(enriched).collect():
        own = [x for x in days if (x.weather_date.strftime("%Y-%m") if build is marts.monthly_stats else x.season)
               == (r.year_month if build is marts.monthly_stats else r.season)]
        _same(r.avg_temperature_c, _mean([x.temp_celsius for x in own]), True)
        _same(r.avg_humidity, _mean([x.humidity for x in own]), True)
        _same(r.total_rain_mm, sum(x.rain_mm for x in own if x.rain_mm is not None), True)
