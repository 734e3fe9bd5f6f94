"""Stateful plans on small made-up batches: merges, ordered appends, stream restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cirrus import jobs
from cirrus.operators import staging
from cirrus.plans import campaign, loading, merge, refresh
from cirrus.plans.storage import ObservationLog, read_current
from cirrus.schemas import RAW_ALL_COLUMNS, RAW_SCHEMA
from cirrus.sources import records
from cirrus.sources.tables import read_pending
from cirrus.streaming import marts as smarts
from tests.compare import diff_rows


def _row(station, day, temp, loaded, main="Rain"):
    d = None if day is None else dt.date(2024, 1, day)
    return (station, d, 1704067200, temp, 80, 1010, 50, 4.0, 90, 0.5, 0.0, main, main.lower(),
            None if loaded is None else dt.datetime(2024, 2, loaded))


# Made-up versions of a few station-days: revised values, exact repeats, null dates.
BATCHES = [
    [_row(1, 1, 2.0, 1), _row(1, 2, 3.0, 1), _row(2, 1, 9.0, 1)],
    [_row(1, 1, 2.5, 2), _row(1, 1, 2.5, 2), _row(1, None, 1.0, 2)],
    [_row(1, 2, 3.5, 3, "Clear"), _row(2, 1, 8.0, None), _row(1, None, 0.5, 3)],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_in_turn_equals_bulk_and_rebuild(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-")
    seq, bulk, turns = (merge.LatestTable(spark, f"{root}/{name}") for name in ("seq", "bulk", "turns"))
    monkeypatch.setattr(merge, "FOLD_AFTER", 2)
    for b in BATCHES:
        seq.merge(_frame(spark, b))
    assert len(seq.log.commits()) == 1  # folded
    seq.merge(_frame(spark, BATCHES[1]))  # a replayed batch changes nothing
    every = _frame(spark, [r for b in BATCHES for r in b])
    bulk.merge(every)
    turns.merge_in_turn(every.withColumn("load_date", F.to_date("ingested_at")), "load_date",
                        [dt.date(2024, 2, d) for d in (1, 2, 3)] + [None])
    assert len(turns.log.commits()) == 4
    rebuilt = _rows(staging.staged_observations(every))
    assert [_rows(t.read_staged()) for t in (seq, bulk, turns)] == [rebuilt] * 3


def test_unfinished_batches_are_not_read(spark):
    """A folder without Spark's closing file stands for a write that was stopped."""
    log = ObservationLog(spark, f"{tempfile.mkdtemp(prefix='log-')}/log", RAW_SCHEMA)
    log.append(_frame(spark, BATCHES[0]))
    log.append(_frame(spark, BATCHES[1]))
    os.remove(f"{log.commits()[1].removeprefix('file:')}/_SUCCESS")
    assert _rows(log.read()) == sorted(BATCHES[0], key=repr)
    assert log.append(_frame(spark, BATCHES[2])) == 3 and log.read().count() == 6
    assert log.append(_frame(spark, [])) == 0 and len(log.commits()) == 2


def test_ordered_append_keeps_every_row(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = ObservationLog(spark, f"{root}/log", RAW_SCHEMA)
    rows = [r for b in BATCHES for r in b]
    tagged = _frame(spark, rows).withColumn("load_date", F.to_date("ingested_at"))
    order = sorted({r[-1].date() for r in rows if r[-1] is not None}) + [None]
    audit = log.append_ordered(tagged, "load_date", order)
    assert sum(n for _, n in audit) == len(rows)
    assert dict(audit)[None] == 1
    assert _rows(log.read()) == sorted(rows, key=repr)
    assert len(log.commits()) == len(order)


def test_stream_restart_processes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    _frame(spark, BATCHES[0]).write.parquet(f"{landing}/weather_raw-0.parquet")
    smarts.keep_latest_per_day(spark, f"{landing}/weather_raw*", f"{root}/state")
    for i in (1, 2):
        _frame(spark, BATCHES[i]).write.parquet(f"{landing}/weather_raw-{i}.parquet")
    smarts.keep_latest_per_day(spark, f"{landing}/weather_raw*", f"{root}/state")
    table = smarts.keep_latest_per_day(spark, f"{landing}/weather_raw*", f"{root}/state")
    expected = staging.staged_observations(_frame(spark, [r for b in BATCHES for r in b]))
    assert _rows(table.read_staged()) == _rows(expected)


def test_streamed_spells_follow_late_days(spark):
    root = tempfile.mkdtemp(prefix="spells-")
    landing = f"{root}/landing"

    def spells():
        table = smarts.keep_rain_spells(spark, f"{landing}/weather_raw*", f"{root}/state")
        return sorted((r.start_date.day, r.days) for r in table.read().collect())

    _frame(spark, [_row(5, d, 1.0, 1) for d in (1, 2, 4, 5)]).write.parquet(f"{landing}/weather_raw-0.parquet")
    assert spells() == [(1, 2), (4, 2)]
    _frame(spark, [_row(5, 3, 1.0, 2)]).write.parquet(f"{landing}/weather_raw-1.parquet")
    assert spells() == [(1, 5)]


def test_stop_before_the_checkpoint_commit_is_harmless(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stopped-")
    landing = f"{root}/landing"
    _frame(spark, [r for b in BATCHES for r in b]).write.parquet(f"{landing}/weather_raw-0.parquet")
    whole = merge.merge_and_follow

    def stopped(*args):
        whole(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(merge, "merge_and_follow", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        smarts.keep_month_marts(spark, f"{landing}/weather_raw*", f"{root}/state")
    monkeypatch.setattr(merge, "merge_and_follow", whole)
    stats, counts = smarts.keep_month_marts(spark, f"{landing}/weather_raw*", f"{root}/state")
    staged = staging.staged_observations(_frame(spark, [r for b in BATCHES for r in b]))
    assert _rows(stats.read()) == _rows(smarts.monthly_stats(staged))
    assert _rows(counts.read()) == _rows(smarts.condition_counts(staged))


def test_refresh_leaves_other_groups_as_stored(spark):
    """A stored figure that no computation gives shows which groups were rewritten."""
    latest, stats, _ = smarts.month_tables(spark, tempfile.mkdtemp(prefix="refresh-"))
    follow = [(stats, smarts.monthly_stats)]
    merge.merge_and_follow(latest, _frame(spark, BATCHES[0]), merge.station_month(), follow)
    marked = spark.createDataFrame(stats.read().withColumn("avg_humidity", F.lit(-1.0)).collect(), stats.schema)
    stats.replace(marked.select("station_id", "year_month"), marked)
    # Station 2's row repeats what is stored, so only station 1 changes.
    merge.merge_and_follow(latest, _frame(spark, [_row(1, 1, 7.0, 5), _row(2, 1, 9.0, 1)]), merge.station_month(), follow)
    assert {r.station_id: r.avg_humidity for r in stats.read().collect()} == {1: 80.0, 2: -1.0}


def test_campaign_goes_back_run_by_run(spark):
    """Made-up service: station 1 answers days 1-3 and 6-10, station 2 only the last day before the floor."""
    days = [(1, dt.date(2024, 1, d)) for d in (1, 2, 3, 6, 7, 8, 9, 10)] + [(2, dt.date(2023, 12, 31)), (3, None)]
    answers = spark.createDataFrame(days, "station_id long, weather_date date")
    state = tempfile.mkdtemp(prefix="campaign-")

    def run():
        found = campaign.run_campaign(spark, answers, state, floor="2024-01-01T00:00:00Z", max_days=4)
        return sorted((r.station_id, r.run_no, r.start_date.day, r.days_requested, r.rows_appended, r.oldest_date.day)
                      for r in found.collect())

    want = [(1, 1, 10, 4, 4, 7), (1, 2, 6, 4, 2, 3), (1, 3, 2, 2, 2, 1)]
    assert run() == want
    assert run() == want  # the log already holds everything


def test_backfill_runs_continue_on_one_state(spark, data_root):
    folder, state = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="backfill-")
    first = {r.station_id: r for r in jobs.backfill_run(spark, folder, state=state).collect()}
    second = {r.station_id: r for r in jobs.backfill_run(spark, folder, state=state).collect()}
    extended = [s for s, r in first.items() if r.rows_appended]
    assert extended and all(second[s].start_ts < first[s].start_ts for s in extended)
    refused = loading.quarantine_log(spark, f"{state}/quarantine").read()
    assert refused.count() == refused.select("response_id").distinct().count() > 0


def test_all_that_landed_is_appended_once(spark, data_root):
    folder, state = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="landed-")
    got = jobs.load_and_report(spark, folder, state=state)
    parts = [jobs.raw_scan(spark, folder), jobs.flatten_responses(spark, folder), jobs.typed_json_load(spark, folder)]
    parts = [p.select(*RAW_ALL_COLUMNS) for p in parts]
    log = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = smarts.monthly_stats(staging.staged_observations(log))
    want = list(map(tuple, want.collect()))
    assert diff_rows(want, map(tuple, got.collect())) == ([], [])
    # Nothing new has landed.
    assert diff_rows(want, map(tuple, jobs.load_and_report(spark, folder, state=state).collect())) == ([], [])
    assert jobs.typed_json_load(spark, folder, state=state).count() == 0


def test_only_new_files_are_loaded(spark, data_root):
    log = ObservationLog(spark, f"{tempfile.mkdtemp(prefix='files-')}/log", RAW_SCHEMA)
    landed = read_pending(spark, f"{data_root}/sf0.001")
    every = {r.batch_id for r in records.typed_json_load(landed).select("batch_id").collect()}
    half = sorted(every)[len(every) // 2]

    def load(files):
        result = loading.load_pending_files(spark, files, log, tempfile.mkdtemp(prefix="load-"))
        return {r.batch_id for r in result.rows.collect()}, result.rows_written

    first, n = load(landed.where(F.col("batch_id") < half))
    second, m = load(landed)
    assert first and second and first | second == every and not first & second
    assert load(landed) == (set(), 0) and log.read().count() == n + m


def test_streamed_landings_equal_the_batch_jobs(spark, data_root):
    """Each stream is called twice on its state: the second call finds nothing new."""
    folder, state = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="ingest-")
    for streamed, whole in ((jobs.streaming_ingest, jobs.flatten_responses), (jobs.streaming_rejects, jobs.rejected_responses),
                            (jobs.streaming_pending_load, jobs.typed_json_load)):
        for _ in range(2):
            got = streamed(spark, folder, state=f"{state}/{streamed.__name__}")
        names = [c for c in got.columns if whole is jobs.typed_json_load or c != "ingested_at"]
        assert _rows(got.select(*names)) == _rows(whole(spark, folder).select(*names))


def test_marts_read_a_batch_once(spark, sf, tmp_path):
    """A batch may be costly to derive, so merging it reads it once, however many marts follow."""
    raw = jobs.raw_scan(spark, sf).limit(500).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    latest, stats, counts = smarts.month_tables(spark, str(tmp_path))
    merge.merge_and_follow(latest, raw.mapInArrow(count, raw.schema), merge.station_month(),
                           [(stats, smarts.monthly_stats), (counts, smarts.condition_counts)])
    assert seen.value == 500
    assert latest.read().count() == raw.select("station_id", "date").distinct().count()


def test_merged_rows_are_shuffled_once(spark, tmp_path, monkeypatch):
    """Made-up batches: the best rows are chosen in the parts that they are stored in."""
    plans, prepare = [], ObservationLog.prepare
    monkeypatch.setattr(ObservationLog, "prepare", lambda log, rows: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or prepare(log, rows))
    latest, stats, _ = smarts.month_tables(spark, str(tmp_path))
    for batch in BATCHES:
        merge.merge_and_follow(latest, _frame(spark, batch), merge.station_month(), [(stats, smarts.monthly_stats)])
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]
    every = _frame(spark, [r for b in BATCHES for r in b])
    assert _rows(stats.read()) == _rows(smarts.monthly_stats(staging.staged_observations(every)))


def test_latest_rows_are_stored_station_by_station(spark, tmp_path):
    """Tasks that read them then sum up whole months; made-up days of two stations."""
    raw = _frame(spark, [_row(s, d, 1.0, 1) for s in (1, 2) for d in range(1, 21)])
    latest, stats, _ = smarts.month_tables(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would put so few rows into one file anyway
    try:
        merge.merge_and_follow(latest, raw, merge.station_month(), [(stats, smarts.monthly_stats)])
        refresh.refresh_marts(spark, raw, f"{tmp_path}/marts")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for stored in (latest.log.read(), read_current(spark, f"{tmp_path}/marts/stg_weather_data")):
        files = stored.select("station_id", F.input_file_name().alias("file")).distinct()
        assert stored.count() == 40 and files.count() == 2


@pytest.mark.parametrize("name", ["temperature_forecast", "station_clusters", "backfill_campaign"])
def test_staged_rows_are_derived_once(spark, data_root, monkeypatch, name):
    """Jobs that go over the staged rows many times read them from storage."""
    reads = []
    stored = loading.stored
    monkeypatch.setattr(loading, "stored", lambda *given: reads.append(stored(*given)) or reads[-1])
    getattr(jobs, name)(spark, f"{data_root}/sf0.001").count()
    assert len(reads) == 1 and "weather_date" in reads[0].columns
