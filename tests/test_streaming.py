"""Tests for streaming jobs under restarts, duplicate deliveries and late-arriving data."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourbook.definitions import build_result_sql
from hourbook.schemas import TIMESHEET
from hourbook.session import STATE_SETTINGS
from hourbook.sinks import table as table_module
from hourbook.streaming import Feed
from hourbook.streaming.changes import (
    stream_billing_adjustments,
    stream_change_activity,
)
from hourbook.streaming.entries import (
    stream_employee_utilization,
    stream_overbooked_days,
    stream_project_hours,
)
from hourbook.streaming.plan_alerts import stream_plan_alerts
from hourbook.streaming.turnaround import stream_status_turnaround
from tests.comparison import count_rows_as_text, assert_matches_sql
from tests.faults import fail_after_commit, fail_before_commit
from tests.tables import (
    make_change,
    make_entry,
    make_project,
    worked_example,
    write_table,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that writes any given rows to a new inbox file and restarts the job."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, source, table, rows):
        if rows:
            write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows)
        return job(
            spark, source, feed=Feed(str(inbox), files_per_batch=1), output=output
        )

    return run


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_project_hours, "timesheet"),
        (stream_employee_utilization, "timesheet"),
        (stream_overbooked_days, "timesheet"),
        (stream_billing_adjustments, "timesheet_changes"),
        (stream_change_activity, "timesheet_changes"),
        (stream_plan_alerts, "timesheet_changes"),
        (stream_status_turnaround, "timesheet_changes"),
    ],
)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    deliver, tmp_path, job, table
):
    tables = worked_example()
    tables["timesheet"].append(make_entry(50, 2, worked="3:00:00"))
    tables["timesheet_changes"] = [
        make_change(n, "2025-01-02 10:00", new=row)
        for n, row in enumerate(tables["timesheet"])
    ]
    source = write_tables(tmp_path / "source", **tables)
    rows = tables[table]

    deliver(job, source, table, rows[0::2])
    with fail_before_commit("/table"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(job, source, table, rows[1::2])
    with fail_after_commit("/table"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(job, source, table, [])
    result = deliver(job, source, table, [])
    assert_matches_sql(
        result, build_result_sql(job.__name__), source, allow_empty=False
    )


def test_batched_backfill_runs_once_then_stream_resumes_from_inbox(
    spark, example, output, deliver
):
    for _ in range(2):
        backfilled_df = stream_project_hours(spark, example, output=output)
    assert (
        len(list(Path(output, "live_project_hours/checkpoint/commits").glob("[0-9]")))
        == 3
    )
    assert_matches_sql(backfilled_df, build_result_sql("stream_project_hours"), example)

    updated_df = deliver(
        stream_project_hours, example, "timesheet", [make_entry(20, 1, "2020-01-01")]
    )
    assert count_rows_as_text(updated_df.filter("project_id = 20")) == {
        ("20", "3", "26.0000", "2024-01-16", None): 1
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_micro_batch_writes_one_file_per_bucket(
    spark, tmp_path, output, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source = write_tables(
        tmp_path / "source",
        project_details=[make_project(n) for n in range(100)],
        timesheet=[make_entry(n % 100, 1) for n in range(300)],
    )
    stream_project_hours(spark, source, output=output)
    bucket_dirs = Path(output, "live_project_hours/table").rglob("key_part=*")
    assert [len(list(bucket_dir.glob("*.parquet"))) for bucket_dir in bucket_dirs] == [
        1
    ] * 3 * 4


def test_project_hours_handles_edge_cases_across_shuffle_partition_change(
    deliver, tmp_path, settings
):
    edge_cases = [
        make_entry(None, 1),
        make_entry(9, 1),
        make_entry(-1, None, None, None),
        make_entry(-1, 1, None, ""),
    ]
    rows = [
        make_entry(1, 1),
        make_entry(1, 1),
        make_entry(1, 1, worked="7.5"),
        *edge_cases,
    ]
    source = write_tables(
        tmp_path / "source",
        project_details=[make_project(1, hours=8), make_project(-1)],
    )
    deliver(stream_project_hours, source, "timesheet", rows)
    settings({"spark.sql.shuffle.partitions": "7"})
    assert count_rows_as_text(
        deliver(stream_project_hours, source, "timesheet", rows)
    ) == {
        ("1", "6", "4.0000", "2024-01-10", "0.5"): 1,
        ("-1", "4", None, None, None): 1,
    }


def write_one_hour_entries(path, count, **overrides):
    """Write one-hour entries for project 10. Each override sets a column, or drops it if None."""
    values = dict(
        zip(TIMESHEET.names, make_entry(10, 1, date(2024, 1, 10), allocated=""))
    )
    values |= {"status": pa.scalar(1, pa.int32())} | overrides
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({k: [v] * count for k, v in values.items() if v is not None}), path
    )


@pytest.mark.parametrize(
    ("names", "replaced"),
    [
        (["a.parquet"], {}),
        (["a.parquet", "000000_0"], {"task_date": datetime(2024, 1, 10, 12)}),
        (
            ["a.parquet", "b.parquet", "c.parquet"],
            {"task_date": datetime(2024, 1, 10, 12)},
        ),
        (
            ["a.parquet", "b.parquet", "c.parquet", "000000_0", "000001_0"],
            {"status": True},
        ),
        (
            [f"task_date=2024-01-10/status={n}/a.parquet" for n in range(4)],
            {"task_date": None},
        ),
    ],
    ids=["one", "two", "three", "mixed names", "partitioned"],
)
def test_backfill_reads_same_rows_as_batch_job(spark, tmp_path, names, replaced):
    write_table(
        tmp_path / "project_details.parquet", "project_details", [make_project(10)]
    )
    for name in names:
        write_one_hour_entries(tmp_path / "timesheet.parquet" / name, 10, **replaced)
    (row,) = stream_project_hours(
        spark, str(tmp_path), feed=Feed(backfill_batches=1)
    ).collect()
    assert row[:4] == (10, 10 * len(names), 10 * len(names), date(2024, 1, 10))


@pytest.mark.parametrize("column", ["task_hours", "task_date", "user_id"])
@pytest.mark.parametrize("from_inbox", [False, True])
def test_file_with_missing_column_fails_job(spark, tmp_path, column, from_inbox):
    write_table(
        tmp_path / "project_details.parquet", "project_details", [make_project(10)]
    )
    input_dir = tmp_path / "timesheet.parquet"
    write_one_hour_entries(input_dir / "a.parquet", 5)
    write_one_hour_entries(input_dir / "b.parquet", 5, **{column: None})
    with pytest.raises(Exception, match=f"b.parquet lacks the column {column}"):
        stream_project_hours(
            spark, str(tmp_path), feed=Feed(str(input_dir) if from_inbox else None)
        )


def test_inbox_reads_all_non_hidden_files_recursively(spark, example, tmp_path):
    for name in (
        "a.parquet",
        "000000_0",
        "monday/b.parquet",
        "_temporary/c.parquet",
        ".d",
    ):
        write_one_hour_entries(tmp_path / "inbox" / name, 1)
    result = stream_project_hours(spark, example, feed=Feed(str(tmp_path / "inbox")))
    assert [row.entries for row in result.collect()] == [3]


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, example, output
):
    session = spark.newSession()
    stream_project_hours(session, example, feed=Feed(backfill_batches=1), output=output)
    assert (
        "RocksDB" in Path(output, "live_project_hours/checkpoint/offsets/0").read_text()
    )
    assert all(session.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_micro_batch_reads_only_affected_partitions(deliver, empty, output):
    def deliver_insert(change_id, day):
        rows = [make_change(change_id, f"2025-01-{day} 19:00", new=make_entry(1, 1))]
        return deliver(stream_change_activity, empty, "timesheet_changes", rows)

    deliver_insert(1, "05")
    (unaffected_file,) = Path(output, "live_change_activity/table").rglob("*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    result = deliver_insert(2, "20")
    unaffected_file.write_bytes(original_bytes)
    assert [row.inserts for row in result.collect()] == [1] * 8


@pytest.mark.parametrize("job", [stream_project_hours, stream_change_activity])
def test_empty_inbox_returns_empty_table(deliver, example, job):
    assert deliver(job, example, None, []).collect() == []


def test_missing_inbox_raises_error(spark, example, tmp_path):
    with pytest.raises(FileNotFoundError, match="inbox"):
        stream_project_hours(spark, example, feed=Feed(str(tmp_path / "absent")))


def test_polling_job_ingests_files_until_stopped(spark, example, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_table(tmp_path / "late.parquet", "timesheet", [make_entry(10, 1)])
    with ThreadPoolExecutor(1) as pool:
        feed = Feed(str(inbox), poll_seconds=1)
        future = pool.submit(stream_project_hours, spark, example, feed=feed)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            (tmp_path / "late.parquet").rename(inbox / "late.parquet")
            while not any(
                progress["numInputRows"] for progress in query.recentProgress
            ):
                query.processAllAvailable()
        finally:
            query.stop()
        assert [row[:2] for row in future.result().collect()] == [(10, 1)]


def test_utilization_stream_runs_with_auto_broadcast_disabled(spark, messy, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = stream_employee_utilization(spark, messy)
    assert_matches_sql(result, build_result_sql("stream_employee_utilization"), messy)


def test_compaction_does_not_duplicate_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PIECES", 2)
    changes = [
        make_change(n % 4, "2025-01-02 10:00", new=make_entry(1, 1)) for n in range(5)
    ]
    source = write_tables(tmp_path, timesheet_changes=changes)
    result = stream_change_activity(spark, source, feed=Feed(backfill_batches=5))
    assert [row.inserts for row in result.collect()] == [4] * 4


def test_overbooked_day_can_be_retracted_and_reinserted(deliver, empty):
    def deliver_entries(*durations):
        rows = [make_entry(1, 1, worked=duration) for duration in durations]
        overbooked_df = deliver(stream_overbooked_days, empty, "timesheet", rows)
        return [(row.entries, str(row.hours)) for row in overbooked_df.collect()]

    assert deliver_entries("20:00:00", "05:00:00", "bad") == [(2, "25.0000")]
    assert deliver_entries("-01:00:00") == []
    assert deliver_entries("00:00:01") == [(4, "24.0003")]


def test_redelivered_change_is_deduplicated_regardless_of_lateness(
    deliver, empty, settings
):
    # The first timestamp falls in this time zone's DST gap, which must not affect the result.
    settings({"spark.sql.session.timeZone": "America/New_York"})
    first = make_change(1, "2025-03-09 02:30", new=make_entry(1, 1))
    later = make_change(2, "2027-01-01 00:00", old=make_entry(2, 1))
    deliver(stream_change_activity, empty, "timesheet_changes", [first, first, later])
    windows_df = deliver(stream_change_activity, empty, "timesheet_changes", [first])
    window_starts = ["2025-03-08 06", "2025-03-08 12", "2025-03-08 18", "2025-03-09 00"]
    assert count_rows_as_text(windows_df.filter("project_id = 1")) == {
        ("1", f"{start}:00:00", "1", "0", "0"): 1 for start in window_starts
    }


def test_late_changes_update_and_retract_alerts(deliver, tmp_path):
    source = write_tables(
        tmp_path / "source",
        project_details=[make_project(1, hours=10)],
        timesheet=[make_entry(1, 1, worked="4:00:00")],
    )

    def deliver_insert(change_id, day, duration):
        rows = [
            make_change(
                change_id, f"2025-01-{day} 09:00", new=make_entry(1, 1, worked=duration)
            )
        ]
        alerts = deliver(
            stream_plan_alerts, source, "timesheet_changes", rows
        ).collect()
        return {
            row.percent: (row.change_id, row.used_seconds // 3600) for row in alerts
        }

    assert deliver_insert(1, "10", "1:00:00") == {50: (1, 5)}
    assert deliver_insert(2, "20", "5:00:00") == {50: (1, 5), 80: (2, 10), 100: (2, 10)}
    assert deliver_insert(3, "05", "-1:00:00") == {50: (2, 9), 80: (2, 9)}
    assert deliver_insert(4, "25", "-9:00:00") == {50: (2, 9), 80: (2, 9)}


def test_updates_match_inserts_regardless_of_arrival_order(deliver, empty):
    pending = make_entry(None, 1, status=None)
    resolved = make_entry(None, 1)

    def deliver_changes(*rows):
        result = deliver(
            stream_status_turnaround, empty, "timesheet_changes", rows
        ).collect()
        return {row.change_id: (row.update_id, row.wait_seconds) for row in result}

    assert (
        deliver_changes(make_change(9, "2025-01-08 12:00", old=pending, new=resolved))
        == {}
    )
    assert deliver_changes(
        make_change(1, "2025-01-01 12:00", new=pending),
        make_change(2, "2025-01-01 11:59:59.5", new=pending),
        make_change(3, "2025-01-08 12:00:01", new=pending),
    ) == {1: (9, 604800), 2: (None, None), 3: (None, None)}
    assert deliver_changes(
        make_change(8, "2025-01-01 12:00", old=pending, new=resolved),
        make_change(7, "2025-01-01 12:00", old=pending, new=resolved),
    ) == {1: (7, 0), 2: (7, 0), 3: (None, None)}
