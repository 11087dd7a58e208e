"""Tests for loading stored tables: idempotency, failure recovery and incremental feeds."""

from collections import Counter

import pytest

from hourbook import Period, open_tables
from hourbook.definitions import build_result_sql
from hourbook.loading.differences import compare_extracts
from hourbook.loading.merges import (
    merge_rate_changes,
    merge_timesheet_changes,
    refresh_member_hours,
)
from hourbook.loading.months import MonthlyEntries, load_timesheet_by_month
from hourbook.loading.uploads import ingest_timesheet_uploads
from hourbook.operators.filters import filter_by_period
from hourbook.plans.billing import monthly_invoice_lines
from hourbook.plans.closing import InvoiceRegister, close_billing_month
from hourbook.plans.reports import report_employee_utilization
from hourbook.sinks.table import StoredTable
from tests.comparison import count_rows_as_text, assert_matches_sql, executed_plan
from tests.faults import Stopped, fail_before_commit
from tests.tables import (
    make_change,
    make_entry,
    generate_messy_tables,
    make_project,
    make_user,
    worked_example,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "feed", "last_table"),
    [
        (merge_timesheet_changes, "timesheet_changes", "merged_timesheet/table"),
        (refresh_member_hours, "timesheet_changes", "member_hours/table"),
        (ingest_timesheet_uploads, "timesheet_uploads", "quarantined_lines"),
        (merge_rate_changes, "rate_changes", "assignment_rates"),
    ],
)
def test_overlapping_batches_with_failure_and_retry_match_single_run(
    spark, messy, tmp_path, output, job, feed, last_table
):
    rows = generate_messy_tables()
    third = len(rows[feed]) // 3
    first_batch = write_tables(
        tmp_path / "early", **rows | {feed: rows[feed][: 2 * third]}
    )
    second_batch = write_tables(tmp_path / "late", **rows | {feed: rows[feed][third:]})

    job(spark, first_batch, output=output)
    version = StoredTable(spark, f"{output}/{last_table}").version
    with fail_before_commit(last_table), pytest.raises(Stopped):
        job(spark, second_batch, output=output)
    assert StoredTable(spark, f"{output}/{last_table}").version == version

    job(spark, second_batch, output=output)
    assert_matches_sql(
        job(spark, first_batch, output=output), build_result_sql(job.__name__), messy
    )


def test_delete_removes_one_duplicate_and_may_arrive_before_insert(
    spark, tmp_path, output
):
    duplicate = make_entry(1, 1)
    missing = make_entry(1, None, None, None)
    changed_at = "2025-01-02 10:00"
    feeds = (
        [
            make_change(1, changed_at, old=duplicate),
            make_change(2, changed_at, old=missing),
        ],
        [
            make_change(3, changed_at, new=missing),
            make_change(4, changed_at, old=make_entry(1, 1, worked="1:00:00")),
        ],
    )
    for n, feed in enumerate(feeds):
        source = write_tables(
            tmp_path / str(n), timesheet=[duplicate, duplicate], timesheet_changes=feed
        )
        merged = merge_timesheet_changes(spark, source, output=output)
        assert count_rows_as_text(merged) == {
            ("1", "1", "2024-01-10", "01:00:00", None, "1"): 1
        }


def test_merge_of_many_partitions_preserves_edge_case_rows_and_session_config(
    spark, tmp_path, output
):
    days = [
        f"{year}-{month:02d}-01" for year in range(2020, 2025) for month in range(1, 13)
    ]
    null_entry = make_entry(None, None, None, None, status=None)
    changed_at = "2025-01-02 10:00"
    rows = [
        make_entry(1, user_id, day, "") for user_id in (1, None, 1) for day in days
    ] + [null_entry] * 3
    feed = [
        make_change(n, f"{day} 10:00", old=rows[n], new=null_entry)
        for n, day in enumerate(days)
    ] * 2
    feed += [
        make_change(-1, changed_at, old=null_entry),
        make_change(-2, changed_at, old=make_entry(9, 9)),
    ]
    source = write_tables(tmp_path / "source", timesheet=rows, timesheet_changes=feed)
    original_conf = spark.conf.getAll
    merged = merge_timesheet_changes(spark, source, output=output)
    assert spark.conf.getAll == original_conf
    assert_matches_sql(
        merged, build_result_sql("merge_timesheet_changes"), source, allow_empty=False
    )
    table = StoredTable(spark, f"{output}/merged_timesheet/table")
    assert table.partitions() == {day[:7] for day in days} | {"undated"}


def test_member_hours_refresh_writes_only_changed_members_and_drops_empty_groups(
    spark, tmp_path, output
):
    first_entry = make_entry(1, 1, "2024-01-01")
    changed_at = "2025-01-02 10:00"
    source = write_tables(
        tmp_path / "source",
        timesheet=[first_entry, make_entry(1, 1), make_entry(1, 2), make_entry(1, 3)],
        timesheet_changes=[
            make_change(1, changed_at, old=first_entry),
            make_change(2, changed_at, old=make_entry(1, 2)),
        ],
    )
    totals = ("1", "1.0000", "2024-01-10", "2024-01-10")
    assert count_rows_as_text(
        refresh_member_hours(spark, source, output=output)
    ) == Counter([("1", "1", *totals), ("1", "3", *totals)])
    stored_df = StoredTable(spark, f"{output}/member_hours/table").read()
    assert Counter(row.user_id for row in stored_df.collect()) == {1: 2, 2: 2, 3: 1}


def test_ingest_validates_each_field_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    # Lines are intentionally malformed to exercise validation.
    expected_reasons = {
        '"1",-2,2025-02-03,"8:0:0",\\N,""\r': None,
        ",,,,,": None,
        "": "expected 6 fields, found 1",
        '1,2,2025-02-03,"7,5",,1': "expected 6 fields, found 7",
        "project_id,user_id,task_date,task_hours,calc_allocated_hours,status": "invalid project_id",
        "1,9223372036854775808,,,,": "invalid user_id",
        "1,2,2025-2-3,,,": "invalid task_date",
        '1,2,,"08:00:00,,': "invalid task_hours",
        "1,2,,, ,": "invalid calc_allocated_hours",
        "1,2,,,,1\r\r": "invalid status",
    }
    lines = [(1, n, line) for n, line in enumerate(["header", *expected_reasons], 1)]
    source = write_tables(tmp_path / "source", timesheet_uploads=lines * 2)
    results = sorted(ingest_timesheet_uploads(spark, source, output=output).collect())
    assert [row.reason for row in results] == list(expected_reasons.values())
    assert (results[0].user_id, results[0].task_seconds, results[0].status) == (
        -2,
        28800,
        None,
    )
    quarantine_df = StoredTable(spark, f"{output}/quarantined_lines").read()
    assert {row.raw_line for row in quarantine_df.collect()} == {
        k for k, v in expected_reasons.items() if v
    }


def test_month_reload_overwrites_only_target_partition(
    spark, example, tmp_path, output
):
    load_timesheet_by_month(spark, example, output=output)
    january_paths = [
        f for f in MonthlyEntries(spark, output).table.folders if f.endswith("2024-01")
    ]

    corrected = [
        make_entry(10, 1, "2024-02-29"),
        make_entry(10, 2, "2024-02-01"),
        make_entry(10, 1, None),
    ]
    source = write_tables(
        tmp_path / "source", **worked_example() | {"timesheet": corrected}
    )
    for month in ("2024-02", "undated", "2024-02"):
        totals = load_timesheet_by_month(spark, source, month=month, output=output)
    assert dict(totals.select("month", "entries").collect()) == {
        "2024-01": 10,
        "2024-02": 2,
        "undated": 1,
    }
    assert january_paths[0] in MonthlyEntries(spark, output).table.folders
    with pytest.raises(ValueError, match="month must be"):
        load_timesheet_by_month(spark, source, month="2024-13", output=output)


def test_period_report_uses_partition_pruning(spark, messy, output):
    monthly_entries = MonthlyEntries(spark, output)
    monthly_entries.load(open_tables(spark, messy).entries)
    tables = open_tables(spark, messy).using_entries(monthly_entries.read())
    report = report_employee_utilization(spark, tables)
    assert_matches_sql(report, build_result_sql("report_employee_utilization"), messy)
    plan = executed_plan(filter_by_period(tables.entries, Period.year(2024)))
    assert "PartitionFilters: [isnotnull(task_month" in plan


def test_invoice_lines_use_effective_rates_and_are_idempotent(spark, tmp_path, output):
    days = ["2024-01-04", "2024-01-05", "2024-01-19", "2024-01-20", "2024-02-01"]
    source = write_tables(
        tmp_path / "source",
        user_details=[make_user(1)],
        project_details=[make_project(1)],
        timesheet=[make_entry(1, 1, day) for day in days],
        rate_changes=[
            (1, 1, 1, "2024-01-05", "999"),
            (2, 1, 1, "2024-01-05", "100"),
            (2, 1, 1, "2024-01-05", "100"),
            (3, 1, 1, "2024-01-20", None),
            (4, 1, 1, None, "555"),
        ],
    )
    monthly_invoice_lines(spark, source, output=output)
    assert count_rows_as_text(monthly_invoice_lines(spark, source, output=output)) == {
        ("1", "1", "2024-01-01", "4.0000", "2.0000", "200.000000"): 1,
        ("1", "1", "2024-02-01", "1.0000", "1.0000", None): 1,
    }


def test_reingesting_same_uploads_is_noop(spark, messy, output):
    for _ in range(2):
        ingest_timesheet_uploads(spark, messy, output=output)
    assert StoredTable(spark, f"{output}/uploaded_entries").version == 1


def test_billing_close_adjusts_prior_periods_and_overwrites_only_target_month(
    spark, tmp_path, output
):
    december_entry = make_entry(1, 1, "2024-12-30", "2:00:00")
    changed_at = "2025-01-20 10:00"
    source = write_tables(
        tmp_path / "source",
        user_details=[make_user(1), make_user(2)],
        project_details=[make_project(1), make_project(2), make_project(3, billable=0)],
        timesheet=[
            december_entry,
            make_entry(2, 1, "2024-12-30"),
            make_entry(1, 1, "2025-01-31"),
        ],
        timesheet_changes=[
            make_change(
                1,
                changed_at,
                old=december_entry,
                new=make_entry(1, 1, "2024-12-30", "0:30:00"),
            ),
            make_change(2, changed_at, old=december_entry),
            *[make_change(3, changed_at, new=make_entry(1, 2, "2025-01-01", "3:00:00"))]
            * 2,
            make_change(4, changed_at, new=make_entry(1, 1, "2025-02-01")),
            make_change(5, changed_at, new=make_entry(3, 1, "2025-01-10")),
            make_change(6, changed_at, new=make_entry(1, 99, "2025-01-10")),
        ],
        rate_changes=[(1, 1, 1, "2024-01-01", "100"), (2, 1, 1, "2025-01-15", "120")],
    )
    close_billing_month(spark, source, month="2024-12", output=output)
    with fail_before_commit("invoice_register"), pytest.raises(Stopped):
        close_billing_month(spark, source, output=output)
    assert InvoiceRegister(spark, output).lines("2025-01").isEmpty()

    for _ in range(2):
        invoices = close_billing_month(spark, source, output=output)
    assert invoices.collect() == [(1, 4, 3, 120, -150, -30)]
    register = InvoiceRegister(spark, output)
    assert register.invoices("2024-12").count() == 2
    assert count_rows_as_text(register.lines("2025-01")) == Counter(
        [
            ("1", "1", "2024-12-01", "-1.5000", "0.0000", "-150.000000"),
            ("1", "1", "2025-01-01", "1.0000", "0.0000", "120.000000"),
            ("1", "2", "2025-01-01", "3.0000", "3.0000", "0.000000"),
        ]
    )
    with pytest.raises(ValueError, match="month must be"):
        close_billing_month(spark, source, month="2025-13", output=output)


def test_compare_extracts_diffs_full_rows_including_duplicates(spark, tmp_path, output):
    unchanged = make_entry(1, 1)
    null_entry = make_entry(None, None, None, None)
    original = make_entry(2, 1)
    old_extract = write_tables(
        tmp_path / "older",
        timesheet=[unchanged, null_entry, null_entry, null_entry, original],
    )
    reformatted = make_entry(2, 1, worked="1:00:00")
    new_extract = write_tables(
        tmp_path / "newer", timesheet=[null_entry, unchanged, reformatted]
    )
    for _ in range(2):
        differences = compare_extracts(spark, old_extract, new_extract, output=output)
    assert count_rows_as_text(
        differences.select("task_hours", "op", "copies")
    ) == Counter(
        [(None, "delete", "2"), ("01:00:00", "delete", "1"), ("1:00:00", "insert", "1")]
    )
    assert compare_extracts(spark, old_extract, old_extract, output=output).isEmpty()
    with pytest.raises(ValueError, match="lacks the column"):
        compare_extracts(
            spark, old_extract, {"timesheet": spark.range(1)}, output=output
        )
