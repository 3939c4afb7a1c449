"""Streams give the batch result however their input is cut up, and after a stop in the middle of a batch."""

import time
from pathlib import Path

import pytest

from rxreach import scratch
from rxreach.queries import streams
from rxreach.sources.tables import read_cleaning_rules, read_table, table_path
from rxreach.streaming import corrections, extracts, snapshots
from rxreach.streaming.runtime import Pace
from tests.support import assert_matches_sql, read_rows, create_table_df, write_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each stream with the table that it follows and the SQL for its final result.
STREAMS = {
    extracts.clean_arrivals: ("provider_extract", streams.STREAM_CLEAN_EXTRACT_SQL),
    extracts.track_market_totals: (
        "provider_extract",
        streams.STREAM_MARKET_TOTALS_SQL,
    ),
    snapshots.refresh_on_arrival: (
        "prescriber_snapshots",
        streams.STREAM_REFRESH_SNAPSHOTS_SQL,
    ),
    corrections.upsert_providers: (
        "prescriber_changes",
        streams.STREAM_UPSERT_PRESCRIBERS_SQL,
    ),
    corrections.monitor_daily_changes: (
        "prescriber_changes",
        streams.STREAM_DAILY_CHANGES_SQL,
    ),
    corrections.track_regional_workload: (
        "prescriber_changes",
        streams.STREAM_REGIONAL_WORKLOAD_SQL,
    ),
    corrections.score_provisional_tiers: (
        "prescriber_changes",
        streams.STREAM_PROVISIONAL_TIERS_SQL,
    ),
}
STREAMS_REQUIRING_PRESCRIBERS = {
    corrections.track_regional_workload,
    corrections.score_provisional_tiers,
}


def split_into_input_files(data_dir, table):
    """Four files, one of them empty or, for snapshots, with an old year that comes after the newest."""
    rows = read_rows(data_dir, table)
    if table != "prescriber_snapshots":
        return [rows[0::3], rows[1::3], [], rows[2::3]]
    newest = [row for row in rows if row["snapshot_year"] == 2022]
    older = [row for row in rows if row["snapshot_year"] != 2022]
    return [older[0::3], newest[0::2] + older[1::3], newest[1::2], older[2::3]]


def start(stream, spark, data_dir, folder, pace):
    first = (
        read_table(spark, data_dir, "prescribers")
        if stream in STREAMS_REQUIRING_PRESCRIBERS
        else spark
    )
    rules = (
        {"rules": read_cleaning_rules(spark, data_dir)}
        if STREAMS[stream][0] == "provider_extract"
        else {}
    )
    return stream(first, f"{folder}/in", f"{folder}/out", pace=pace, **rules)


def delete_checkpoint_commit(output, batch_id):
    """Leave the checkpoint as if the stream had been killed after writing a batch but before recording it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output, "checkpoint", "commits", name).unlink()


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_a_stopped_stream_resumes_to_the_batch_result(
    spark, datasets, tmp_path, stream
):
    data_dir = datasets["awkward"]
    table, sql = STREAMS[stream]
    files = list(enumerate(split_into_input_files(data_dir, table)))

    def run(arrivals):
        for number, rows in arrivals:
            write_rows(tmp_path / "in" / f"{number}.parquet", table, rows)
            time.sleep(0.01)
        return start(stream, spark, data_dir, tmp_path, ONE_FILE_PER_BATCH).result()

    run(files[:2])
    delete_checkpoint_commit(tmp_path / "out", 1)
    assert_matches_sql(run(files[2:]), sql, data_dir)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_a_stream_has_a_result_before_anything_arrives(
    spark, datasets, tmp_path, stream
):
    (tmp_path / "in").mkdir()
    result = start(
        stream, spark, datasets["empty"], tmp_path, ONE_FILE_PER_BATCH
    ).result()
    assert_matches_sql(result, STREAMS[stream][1], datasets["empty"])


def test_a_running_stream_publishes_as_files_arrive(spark, datasets, tmp_path):
    (tmp_path / "in").mkdir()
    running = start(
        extracts.track_market_totals,
        spark,
        datasets["awkward"],
        tmp_path,
        Pace("100 milliseconds"),
    )
    try:
        for count in (1, 2):
            row = {
                "row_no": count,
                "prscrbr_type": "Neurology",
                "prscrbr_state_abrvtn": "NY",
                "tot_clms": 10.5,
            }
            write_rows(tmp_path / "in" / "_partial", "provider_extract", [row])
            (tmp_path / "in" / "_partial").rename(tmp_path / "in" / f"{count}.parquet")
            running.query.processAllAvailable()
            assert running.read().collect() == [
                ("East", "Neurology", count, 0, 10 * count, 10.0)
            ]
    finally:
        running.query.stop()


def test_the_upsert_table_is_plain_parquet_and_a_change_rewrites_one_bucket(
    spark, tmp_path
):
    def deliver(name, providers, trx):
        rows = [
            {
                "change_id": trx + n,
                "change_kind": "upsert",
                "hcp_id": f"H{n}",
                "trx_count": trx,
            }
            for n in providers
        ]
        write_rows(tmp_path / "in" / name, "prescriber_changes", rows)
        corrections.upsert_providers(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", buckets=trx // 25
        ).result()
        return set((tmp_path / "out" / "providers").glob("*/part-*"))

    before = deliver("1.parquet", range(40), 100)
    after = deliver("2.parquet", [7], 200)
    assert len(before) == len(after) == 4 and len(after - before) == 1
    stored = spark.read.parquet(f"{tmp_path}/out/providers").select(
        "hcp_id", "trx_count"
    )
    assert sorted(stored.collect()) == sorted(
        (f"H{n}", 200 if n == 7 else 100) for n in range(40)
    )


def test_a_small_batch_stages_no_table_of_all_providers(spark, tmp_path, monkeypatch):
    providers = [
        {"row_no": n, "hcp_id": f"H{n}", "region": "East", "trx_count": n % 50}
        for n in range(3000)
    ]
    change = {
        "change_id": 1,
        "change_kind": "upsert",
        "hcp_id": "H0",
        "region": "West",
        "trx_count": 900,
    }
    write_rows(tmp_path / "in" / "1.parquet", "prescriber_changes", [change])
    staged = []
    measured_write = scratch.measured_write

    def recording(*arguments, **totals):
        staged.append(measured_write(*arguments, **totals))
        return dict(staged[-1])

    monkeypatch.setattr(scratch, "measured_write", recording)
    table = create_table_df(spark, "prescribers", providers)
    workload = corrections.track_regional_workload(
        table, f"{tmp_path}/in", f"{tmp_path}/out"
    ).result()
    assert sorted(row[:3] for row in workload.collect()) == [
        ("East", 2999, 999),
        ("West", 1, 1),
    ]
    assert max(table["rows"] for table in staged) == 120


def test_days_are_utc_days_in_any_session_time_zone(spark, datasets, setting):
    with setting("spark.sql.session.timeZone", "Pacific/Auckland"):
        days = streams.stream_daily_changes(spark, datasets["awkward"])
        assert_matches_sql(days, streams.STREAM_DAILY_CHANGES_SQL, datasets["awkward"])


def test_growing_state_goes_to_disk_without_changing_the_session(
    spark, datasets, tmp_path
):
    settings = spark.conf.getAll
    feed = table_path(datasets["awkward"], "prescriber_changes")
    running = corrections.monitor_daily_changes(spark, feed, str(tmp_path))
    running.result()
    assert any(
        "rocksdb" in metric
        for metric in running.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.getAll == settings
