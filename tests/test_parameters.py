"""Tests for non-default job parameters, compared against reference SQL with the same values."""

import re

import pytest

from hourbook.catalog import JOBS
from hourbook.definitions import build_result_sql
from tests.comparison import assert_matches_sql


def period(start, end):
    return {"start": start, "end": end}, {"2024-01-01": start, "2024-03-31": end}


CASES = [
    ("missing_timesheet_gaps", *period("2023-12-30", "2024-02-07")),
    ("missing_timesheet_gaps", *period("2024-02-29", "2024-02-29")),
    ("missing_timesheet_gaps", *period("2024-01-06", "2024-01-07")),
    ("missing_timesheet_gaps", *period("2024-03-06", "2024-01-10")),
    ("idle_assignments", *period("2024-06-01", "2024-06-10")),
    ("idle_assignments", *period("2024-06-10", "2024-02-01")),
    (
        "utilization_rolling",
        {"start": "2024-12-02", "end": "2025-01-02", "window_days": 3},
        {"2024-01-01": "2024-12-02", "range(91)": "range(32)", "- 27": "- 2"},
    ),
    ("utilization_rolling", {"end": "2023-12-25"}, {"range(91)": "range(0)"}),
    ("utilization_monthly", {"year": 2023}, {"2024": "2023"}),
    ("project_staff_turnover", {"year": 2025}, {"2024": "2025"}),
    (
        "project_overrun_dates",
        {"as_of": "2024-04-01", "pace_days": 2},
        {"2024-12-31": "2024-04-01", " 28": " 2"},
    ),
    (
        "closed_month_restatements",
        {"closed_through": "2024-03-31"},
        {"2024-12-31": "2024-03-31"},
    ),
    ("top_project_contributors", {"top": 5}, {"<= 3": "<= 5"}),
    ("weekly_timesheet_grid", {"regular_hours": 37.5}, {"144000": "135000"}),
    ("submission_delays", {"late_after_days": 300}, {"> 7": "> 300"}),
    (
        "unusual_work_days",
        {"factor": 1.5, "least_spread_seconds": 20_000},
        {"> 5": "> 1.5", "900": "20000"},
    ),
    ("merge_rate_changes", {"as_of": "2024-01-01"}, {"2025-01-31": "2024-01-01"}),
    ("stream_overbooked_days", {"limit_seconds": 28_800}, {"86400": "28800"}),
]


@pytest.mark.parametrize(
    ("name", "parameters", "edits"), CASES, ids=[case[0] for case in CASES]
)
def test_parameter_overrides_match_reference_sql(spark, messy, name, parameters, edits):
    sql = build_result_sql(name)
    assert all(text in sql for text in edits)
    sql = re.sub("|".join(map(re.escape, edits)), lambda match: edits[match[0]], sql)
    assert_matches_sql(JOBS[name](spark, messy, **parameters), sql, messy)


@pytest.mark.parametrize(
    ("name", "parameter"),
    [
        ("project_summary_pages", "page_size"),
        ("top_project_contributors", "top"),
        ("project_overrun_dates", "pace_days"),
        ("utilization_rolling", "window_days"),
        ("unusual_work_days", "least_spread_seconds"),
        ("billing_audit_sample", "per_project"),
        ("stream_overbooked_days", "limit_seconds"),
        ("stream_change_activity", "slide_hours"),
        ("stream_status_turnaround", "within_days"),
        ("key_person_rank", "tolerance"),
        ("similar_project_teams", "least_similarity"),
        ("recommend_staffing", "top"),
        ("propose_staffing_plan", "week_hours"),
    ],
)
def test_zero_valued_parameter_is_rejected_before_reading_input(spark, name, parameter):
    with pytest.raises(ValueError, match=parameter):
        JOBS[name](spark, {}, **{parameter: 0})
