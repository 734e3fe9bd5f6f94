"""Response acceptance and flattening, record validation, compass and season rules."""

import datetime as dt

import pytest

from cirrus.functions.calendar import meteorological_season
from cirrus.functions.compass import wind_sector
from cirrus.sources import records, responses

# Made-up response bodies for the test; W is a valid condition list.
W = '"weather":[{"main":"Rain","description":"light"}]'
RESPONSE_CASES = [
    # (http_status, body, reason, temp, rain_1h, weather_main)
    (200, '{"data":[{"temp":5,"rain":{"1h":1.5},%s}]}' % W, None, 5.0, 1.5, "Rain"),
    (200, '{"data":[{%s}]}' % W, None, None, 0.0, "Rain"),
    (200, '{"data":[{"rain":{"3h":4},%s}]}' % W, None, None, 0.0, "Rain"),
    (200, '{"data":[{"rain":{"1h":null},%s}]}' % W, None, None, None, "Rain"),
    (200, '{"data":[{"temp":1,%s},{"temp":2,%s}]}' % (W, W), None, 1.0, 0.0, "Rain"),
    (200, '{"data":[{"weather":[{"main":null,"description":"x"}]}]}', None, None, 0.0, None),
    (200, '{"data":[{"rain":null,%s}]}' % W, "bad_precipitation", None, None, None),
    (200, '{"data":[{"rain":1.5,%s}]}' % W, "bad_precipitation", None, None, None),
    (200, '{"data":[{"weather":[{"main":"Rain"}]}]}', "no_condition", None, None, None),
    (200, '{"data":[{"weather":[]}]}', "no_condition", None, None, None),
    (200, '{"data":[]}', "no_data", None, None, None),
    (200, '{bad', "invalid_json", None, None, None),
    (429, '{"data":[{%s}]}' % W, "http_error", None, None, None),
    (None, None, "no_response", None, None, None),
    (200, '{"data":[{"humidity":81.5,%s}]}' % W, "bad_type", None, None, None),
    (200, '{"data":[{"humidity":"81",%s}]}' % W, "bad_type", None, None, None),
    (200, '[1]', "invalid_json", None, None, None),
    (200, '{"data":[{"snow":{"1h":"x"},%s}]}' % W, "bad_precipitation", None, None, None),
]


def _responses(spark):
    rows = [(i, 1, dt.datetime(2024, 1, 1), c[0], c[1], dt.datetime(2024, 1, 2))
            for i, c in enumerate(RESPONSE_CASES)]
    return spark.createDataFrame(
        rows, "response_id long, station_id long, target_ts timestamp, http_status int, body string, "
              "received_at timestamp")


def test_rejection_reasons(spark):
    got = {r.response_id: r.reason for r in
           responses.parse_responses(_responses(spark)).select("response_id", "reason").collect()}
    assert got == {i: c[2] for i, c in enumerate(RESPONSE_CASES)}


def test_flattened_values_and_partition(spark):
    df = _responses(spark)
    flat = {r.response_id: r for r in responses.flatten_responses(df, dt.datetime(2027, 1, 1)).collect()}
    rejected = {r.response_id for r in responses.rejected_responses(df).collect()}
    assert set(flat) | rejected == set(range(len(RESPONSE_CASES)))
    assert not set(flat) & rejected
    for i, (_, _, reason, temp, rain, main) in enumerate(RESPONSE_CASES):
        if reason is None:
            assert (flat[i].temp, flat[i].rain_1h, flat[i].weather_main) == (temp, rain, main)
            assert flat[i].date == dt.date(2024, 1, 1) and flat[i].timestamp == 1704067200


# Made-up landed records for the test, including deliberately broken lines.
GOOD = ('{"date": "2016-12-05", "timestamp": 1480896000, "temp": 23.69, "humidity": 86, '
        '"pressure": 1018, "cloudiness": 28, "wind_speed": 1.51, "wind_deg": 57, "rain_1h": 0.0, '
        '"snow_1h": 0.0, "weather_main": "Clouds", "weather_description": "nuageux ", '
        '"ingested_at": "2024-08-23T23:00:38.228508+00:00"}')
LINE_CASES = [
    (GOOD, None), ("", "empty"), ("  ", "empty"), ('{"date": "2016-12-05", "te', "not_json"),
    ('{"x": 1}', "unknown_key"), ('{"date": "2016/10/08"}', "bad_date"),
    ('{"date": "2021-02-30"}', "bad_date"), ('{"temp": "n/a"}', "bad_type"),
    ('{"humidity": 60.5}', "bad_type"), ('{"humidity": "60"}', "bad_type"),
    ('{"ingested_at": "2024-08-23T23:00:38"}', "bad_type"),
    ('{"ingested_at": "2024-08-23T23:00:38Z"}', None),
    ('{"ingested_at": "2024-08-23T23:00:38+05:30"}', None), ('{"date": null}', None),
]


def test_record_lines_and_files(spark):
    rows = [(1 if i < 1 else 2, i + 1, 7, dt.datetime(2024, 1, 1), c[0]) for i, c in enumerate(LINE_CASES)]
    rows.append((3, 1, 8, dt.datetime(2024, 1, 1), GOOD))
    df = spark.createDataFrame(rows, "batch_id long, line_no int, station_id long, landed_at timestamp, record string")
    got = {r.line_no: r.reason for r in records.check_lines(df).where("batch_id < 3").collect()}
    assert got == {i + 1: c[1] for i, c in enumerate(LINE_CASES)}
    loaded, verdict = records.load_records(df)
    v = {r.batch_id: r for r in verdict.collect()}
    assert v[1].loadable and v[3].loadable and not v[2].loadable
    assert (v[2].first_invalid_line, v[2].reason) == (2, "empty")
    out = loaded.collect()
    assert sorted(r.batch_id for r in out) == [1, 3]
    assert out[0].weather_description == "nuageux "
    assert out[0].ingested_at == dt.datetime(2024, 8, 23, 23, 0, 38, 228508)


@pytest.mark.parametrize("deg,sector", [
    (0, "north"), (22, "north"), (22.5, "north"), (337.5, "north"), (338, "north"), (360, "north"),
    (23, "northeast"), (67.5, "northeast"), (68, "east"), (112.5, "east"), (113, "southeast"),
    (157.5, "southeast"), (158, "south"), (202.5, "south"), (203, "southwest"), (247.5, "southwest"),
    (248, "west"), (292.5, "west"), (293, "northwest"), (337, "northwest"),
    (-1, "unknown"), (361, "unknown"), (None, "unknown")])
def test_compass_sectors(spark, deg, sector):
    df = spark.createDataFrame([(None if deg is None else float(deg),)], "d double")
    assert df.select(wind_sector("d")).first()[0] == sector


def test_seasons(spark):
    dates = [dt.date(2023, m, 1) for m in range(1, 13)] + [None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(meteorological_season("d")).collect()]
    assert got == ["winter", "winter", "spring", "spring", "spring", "summer", "summer", "summer",
                   "fall", "fall", "fall", "winter", None]
