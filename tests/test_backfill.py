"""Backfill cursor and calendar on made-up stations with a fixed clock."""

import datetime as dt

from cirrus.operators import backfill

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 3, 10, 14, 30, tzinfo=UTC)
# (oldest stored date, start, days planned, last target)
CASES = [
    (None, dt.datetime(2024, 3, 9, 14, 30), 900, dt.datetime(2021, 9, 22, 14, 30)),
    (dt.date(2021, 9, 22), dt.datetime(2021, 9, 21), 900, dt.datetime(2019, 4, 6)),
    (dt.date(1995, 1, 1), dt.datetime(1994, 12, 31), 730, dt.datetime(1993, 1, 1)),
    (dt.date(1993, 1, 2), dt.datetime(1993, 1, 1), 1, dt.datetime(1993, 1, 1)),
    (dt.date(1993, 1, 1), dt.datetime(1992, 12, 31), 0, None),
]


def _tables(spark):
    stations = spark.createDataFrame([(i,) for i in range(len(CASES))], "station_id long")
    raw_rows = [(i, c[0]) for i, c in enumerate(CASES) if c[0] is not None]
    raw_rows.append((0, None))  # a null date does not count as stored history
    raw = spark.createDataFrame(raw_rows, "station_id long, date date")
    return stations, raw


def test_cursor_and_calendar(spark):
    stations, raw = _tables(spark)
    cursor = backfill.backfill_cursor(stations, raw, NOW)
    starts = {r.station_id: r.start_ts for r in cursor.collect()}
    cal = backfill.backfill_calendar(cursor)
    per = {}
    for r in cal.collect():
        per.setdefault(r.station_id, []).append((r.day_index, r.target_ts))
    for i, (_, start, days, last) in enumerate(CASES):
        assert starts[i] == start
        got = sorted(per.get(i, []))
        assert len(got) == days
        if days:
            assert got[0] == (0, start) and got[-1][1] == last


def test_progress(spark):
    stations, raw = _tables(spark)
    prog = {r.station_id: r for r in backfill.backfill_progress(backfill.backfill_cursor(stations, raw, NOW)).collect()}
    assert prog[2].days_to_floor == 730 and prog[2].runs_needed == 1
    assert prog[4].days_to_floor == 0 and prog[4].runs_needed == 0
    assert prog[1].cursor_date == dt.date(2021, 9, 21)
    assert prog[1].days_to_floor == (dt.date(2021, 9, 21) - dt.date(1993, 1, 1)).days + 1
