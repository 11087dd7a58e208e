"""Tests for physical plan properties that affect scalability on a large cluster."""

import inspect
import re

import pytest

from hourbook import Period, open_tables
from hourbook.catalog import JOBS
from hourbook.definitions import build_result_sql
from hourbook.loading.merges import merge_timesheet_changes, refresh_member_hours
from hourbook.operators.aggregates import aggregate_member_activity
from hourbook.operators.filters import filter_by_period
from hourbook.plans import portfolio, reports
from hourbook.plans.billing import build_invoice_lines
from hourbook.plans.portfolio import manager_portfolio
from tests.comparison import assert_matches_sql, executed_plan
from tests.metrics import measured
from tests.tables import (
    make_change,
    format_duration,
    make_entry,
    make_project,
    make_user,
    write_table,
    write_tables,
)

JOBS_WITHOUT_OUTPUT = [
    name
    for name, job in JOBS.items()
    if ".plans." in job.__module__ and "output" not in inspect.signature(job).parameters
]


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def find_timesheet_scans(plan):
    return re.findall(r"FileScan parquet .*/timesheet\.parquet.*", plan)


def assert_plan_scales(df):
    df.collect()
    plan = executed_plan(df)
    assert not re.search(
        r"Cartesian|NestedLoop|Python|InPandas|BroadcastExchange", plan
    )
    assert len(find_timesheet_scans(plan)) <= 1
    # Only the partial results of a global aggregate may be shuffled to a single partition.
    assert not re.search(
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])", plan
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_OUTPUT)
def test_analysis_jobs_scan_timesheet_once_and_stay_parallel(spark, messy, name):
    assert_plan_scales(JOBS[name](spark, messy))


@pytest.mark.parametrize(
    "report", [reports.project_summary, reports.project_billing, reports.member_billing]
)
def test_all_time_reports_read_at_most_three_columns_in_one_scan(spark, messy, report):
    tables = open_tables(spark, messy)
    result = report(tables, tables.entries)
    assert_plan_scales(result)
    (scan,) = find_timesheet_scans(executed_plan(result))
    assert re.search(
        r"struct<project_id:bigint,(user_id:bigint,)?task_hours:string>", scan
    )


def test_invoice_lines_plan_stays_parallel(spark, messy):
    assert_plan_scales(build_invoice_lines(open_tables(spark, messy)))


def test_manager_portfolio_avoids_join_explosion_on_skewed_project(spark, tmp_path):
    # Joining every manager of project 1 to every member would produce 900 million pairs.
    user_ids = range(30_000)
    source = write_tables(
        tmp_path,
        user_details=[make_user(n) for n in user_ids],
        project_details=[make_project(1), make_project(2)],
        project_user_mapping=[(1, n, 1, None) for n in user_ids]
        + [(2, 0, 1, None), (2, 1, 0, None), (2, -1, 0, None)],
    )
    team_sizes = manager_portfolio(spark, source).groupBy("team_size").count()
    assert dict(team_sizes.collect()) == {29_999: 29_999, 30_000: 1}


def test_period_filter_is_pushed_down_to_scan(spark, messy):
    tables = open_tables(spark, messy)
    activity = aggregate_member_activity(
        filter_by_period(tables.entries, Period.year(2024))
    )
    result = reports.employee_utilization(tables, activity)
    assert_plan_scales(result)
    (scan,) = find_timesheet_scans(executed_plan(result))
    assert (
        "GreaterThanOrEqual(task_date,2024-01-01), LessThanOrEqual(task_date,2024-12-31)"
        in scan
    )


def test_manager_portfolio_shuffle_is_linear_with_shared_projects(spark, tmp_path):
    # Each user also manages a project of their own, so every portfolio is distinct.
    user_ids = range(30_000)
    source = write_tables(
        tmp_path,
        user_details=[make_user(n) for n in user_ids],
        project_details=[make_project(n) for n in (-1, -2, -3, *user_ids)],
        project_user_mapping=[
            (p, n, 1, None) for n in user_ids for p in (-1, -2, -3, n)
        ]
        + [(-1, -7, 0, None), (5, -7, 0, None), (5, -8, 0, None)],
    )
    with measured(spark) as metrics:
        team_sizes = (
            manager_portfolio(spark, source).groupBy("team_size").count().collect()
        )
    assert dict(team_sizes) == {30_000: 29_999, 30_001: 1}
    assert len(user_ids) < metrics.shuffled < 20 * 4 * len(user_ids)


@pytest.mark.parametrize("crowd", [0, 1])
def test_team_sizes_are_independent_of_skew_threshold(spark, messy, monkeypatch, crowd):
    monkeypatch.setattr(portfolio, "CROWD_MANAGERS", crowd)
    assert_matches_sql(
        manager_portfolio(spark, messy), build_result_sql("manager_portfolio"), messy
    )


@pytest.mark.parametrize("job", [merge_timesheet_changes, refresh_member_hours])
def test_single_change_shuffles_under_one_percent_of_rows(spark, tmp_path, output, job):
    rows = [
        make_entry(n % 50, n % 401, worked=format_duration(n)) for n in range(20_000)
    ]
    job(spark, write_tables(tmp_path / "before", timesheet=rows), output=output)
    changes = [make_change(1, "2025-01-02 10:00", old=rows[7])]
    source = write_tables(tmp_path / "after", timesheet=rows, timesheet_changes=changes)
    with measured(spark) as metrics:
        result = job(spark, source, output=output)
    assert 0 < metrics.shuffled < len(rows) / 100
    assert_matches_sql(result, build_result_sql(job.__name__), source)


def test_merge_writes_month_partitions_without_sorting(spark, tmp_path):
    rows = [
        make_entry(n % 50, n % 401, f"2024-{n % 12 + 1:02d}-10", format_duration(n))
        for n in range(20_000)
    ]
    changes = [make_change(n, "2025-01-02 10:00", old=rows[n]) for n in range(12)]
    source = write_tables(tmp_path, timesheet=rows, timesheet_changes=changes)
    with measured(spark) as metrics:
        result = merge_timesheet_changes(spark, source)
    write_stages = [
        stage for stage in metrics.stages if stage.outputRecords() > len(rows) / 2
    ]
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0, 0]
    assert_matches_sql(result, build_result_sql("merge_timesheet_changes"), source)


def test_merge_aggregates_changes_and_entries_in_small_tasks(spark, tmp_path):
    rows = [make_entry(1, n, f"2024-{n % 12 + 1:02d}-10") for n in range(1201)]
    changes = [
        make_change(n, f"2025-01-{n % 12 + 1:02d} 10:00", old=rows[n])
        for n in range(1200)
    ]
    write_table(tmp_path / "timesheet.parquet", "timesheet", rows)
    for n in range(12):
        write_table(
            tmp_path / f"timesheet_changes.parquet/{n}",
            "timesheet_changes",
            changes[n::12],
        )
    # Spark adds a 4 MB open cost per file; this setting packs files into tasks as on a large table.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    with measured(session) as metrics:
        result = merge_timesheet_changes(session, str(tmp_path))
    scan_stages = [
        stage
        for stage in metrics.stages
        if stage.inputRecords() and stage.peakExecutionMemory()
    ]
    task_counts = [
        stage.numTasks()
        for stage in scan_stages
        if stage.shuffleWriteRecords() >= len(changes)
    ]
    assert len(task_counts) == 3 and min(task_counts) >= 3
    assert [row.user_id for row in result.collect()] == [1200]
