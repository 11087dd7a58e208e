"""Tests for jobs against hand-calculated results on a small synthetic dataset of edge cases."""

from collections import Counter
from decimal import Decimal

import pytest

from hourbook.catalog import JOBS
from tests.tables import make_change, make_entry, make_user, write_tables

EDITED_ENTRY = make_entry(10, 1, "2024-01-31", "0:30:00", "8:00:00", 0)
COMPANY_TABLES = {
    "user_details": [make_user(1), make_user(2, active=0), (3, None, "Last3", 2)],
    "project_details": [
        (10, "A", " s1 ", 4, "2024-01-02", "2024-01-31", " Fixed", "1000", 1, 1),
        (20, "B", "S1", None, "2024-03-01", "2024-01-02", None, None, 0, 1),
        (30, None, "", 0, None, None, "fixed", "0", 1, None),
        (40, "D", None, 10, None, "2023-12-31", None, None, 2, 1),
        (50, "E", None, None, "2024-03-31", None, None, None, 0, 0),
    ],
    "project_user_mapping": [
        (10, 1, 1, "100"),
        (10, 1, 0, "120"),
        (10, 2, 0, None),
        (10, None, 0, "5"),
        (20, 1, 2, "0"),
        (40, 1, 0, "1"),
        (50, 1, 1, None),
        (99, 9, 1, "1"),
    ],
    "timesheet": [
        make_entry(10, 1, "2024-01-01", "2:00:00", "1:00:00"),
        make_entry(10, 1, "2024-01-01", "02:00:00"),
        EDITED_ENTRY,
        make_entry(10, 1, "2024-03-31", "-1:00:00", "1:00:00"),
        make_entry(10, 2, "2023-12-31", "bad"),
        make_entry(10, 9, None),
        make_entry(20, 1, "2024-01-03", "1:30:00", "bad"),
        make_entry(30, 1, "2024-04-01", status=2),
        make_entry(40, 1, "2024-12-04", "3:00:00", status=0),
        make_entry(None, 1, "2024-01-06", None, "2:00:00"),
    ],
    "timesheet_changes": [
        *[make_change(1, "2025-01-07 23:59", new=make_entry(10, 1, "2024-12-31"))] * 2,
        make_change(2, "2025-01-08 00:00", new=make_entry(10, 1, "2024-12-31", "bad")),
        make_change(
            3, "2025-01-02 09:00", new=make_entry(30, 2, "2025-01-04", "2:00:00")
        ),
        make_change(
            4,
            "2025-01-09 09:00",
            old=EDITED_ENTRY,
            new=make_entry(10, 1, "2024-01-31", "2:00:00"),
        ),
        make_change(
            5,
            "2025-01-09",
            old=make_entry(10, 2, "2023-12-05"),
            new=make_entry(10, 2, "2023-12-06"),
        ),
        make_change(6, "2025-01-09 09:00", old=make_entry(99, 1, "2024-05-05")),
    ],
    "rate_changes": [
        (2, 10, 1, "2024-01-01", "100"),
        (1, 10, 1, "2024-01-01", "90"),
        (3, 10, 1, "2024-02-01", "100"),
        (4, 10, 1, "2025-02-01", None),
        (5, 20, 1, "2025-01-31", None),
        *[(6, 77, 7, "2024-06-01", "7")] * 2,
        (7, 10, 2, None, "9"),
        (8, None, 1, "2024-01-01", "9"),
    ],
}

# Expected rows keyed by job name, plus optional SQL applied to its result. "-" represents null.
EXPECTED = {
    "source_quality_audit": """
        entry_unknown_project|10|1; entry_unknown_user|10|1; entry_no_date|10|1
        entry_no_duration|10|1; entry_bad_duration|10|2; entry_negative|10|1
        mapping_unknown_project|8|1; mapping_unknown_user|8|2; mapping_repeated_pair|8|2
        mapping_no_rate|8|2; project_no_manager|5|3; project_bad_flag|5|2
        project_dates_reversed|5|1; user_no_name|3|1; user_bad_flag|3|1""",
    "duplicate_entries": "10|1|2024-01-01|7200|2|2",
    "work_outside_project_dates": """
        10|before|3|2|2|4; 10|after|1|1|60|-1; 20|before|1|1|58|1.5; 40|after|1|1|339|3""",
    "hours_reconciliation": """
        2023-12|inactive_user|1|-; undated|unknown_user|1|1; 2024-01|unknown_project|1|-
        2024-01|billable|3|4.5; 2024-01|non_billable|1|1.5; 2024-03|billable|1|-1
        2024-04|billable|1|1; 2024-12|uncounted_project|1|3""",
    "rate_validity_periods": """
        10|1|2024-01-01|2025-01-31|100; 10|1|2025-02-01|-|-
        20|1|2025-01-31|-|-; 77|7|2024-06-01|-|7""",
    "merge_rate_changes": """
        10|1|1|100|unchanged; 10|2|0|-|unchanged; 20|1|0|-|updated; 40|1|0|1|unchanged
        50|1|1|-|unchanged; 99|9|1|1|unchanged; 77|7|0|7|inserted""",
    "unbilled_work": """
        10|2|no_rate|1|-|2023-12-31|2023-12-31; 10|9|unknown_user|1|1|-|-
        30|1|not_assigned|1|1|2024-04-01|2024-04-01""",
    "billing_overcount_by_project": "10|4|3.5|14|10.5|multiplied; 30|0|1|0|-1|dropped",
    "sow_consumption": "S1|2|4|1000|6|350",
    "closed_month_restatements": """
        10|2024-01-01|4.5|2|0.5|6; 10|2024-12-01|0|1|0|1; 99|2024-05-01|0|0|1|-1""",
    "allocate_overhead_hours": "10|2024-01-01|4.5|1.5|450|75; 30|2024-04-01|1|0|0|0",
    "project_budget_burn": """
        10|2023-12-01|0|0|0|0|0; 10|2024-01-01|4.5|4.5|450|1.125|0.45
        10|2024-03-01|-1|3.5|350|0.875|0.35; 20|2024-01-01|1.5|1.5|0|-|-
        30|2024-04-01|1|1|0|-|-; 40|2024-12-01|3|3|3|0.3|-""",
    "project_overrun_dates": "10|3.5|0|2024-01-31|-; 40|3|3|-|66",
    "classification_rollup |> WHERE period IN ('2023', '2024-01', 'all')": """
        classification|fixed|2023|1|1|-|-; classification|fixed|2024-01|1|1|4.5|4.5
        classification|fixed|all|2|2|4.5|4.5; classification||2024-01|1|1|1.5|-
        classification||all|2|1|4.5|-
        company||2023|1|1|-|-; company||2024-01|2|1|6|4.5; company||all|4|2|9|4.5""",
    "project_staff_turnover |> WHERE project_id = 10": """
        10|2024-01-01|1|1|0|1; 10|2024-02-01|0|0|0|1
        10|2024-03-01|1|0|1|0; 10|2024-04-01|0|0|0|1""",
    "utilization_monthly |> WHERE month < DATE '2024-06-01'": """
        1|2024-01-01|4.5|1.5|0.75|-|1; 1|2024-02-01|-|-|-|0.75|-; 1|2024-03-01|-1|-|-|-|-
        1|2024-04-01|1|-|1|-|1; 1|2024-05-01|-|-|-|1|-""",
    "utilization_rolling |> WHERE day(as_of) IN (28, 29) AND month(as_of) < 3": """
        1|2024-01-28|4|1.5|3; 1|2024-01-29|-|1.5|2; 1|2024-02-28|-|-|0; 1|2024-02-29|-|-|0""",
    "allocation_variance": "1|2024-01-01|1|3|2|1|1|2; 1|2024-03-01|1|0|-1|1|-2|-1",
    "weekly_timesheet_grid |> WHERE week_start <= DATE '2024-01-01'": """
        1|2024-01-01|4|-|1.5|-|-|-|-|5.5|0; 2|2023-12-25|-|-|-|-|-|-|-|-|0""",
    "missing_timesheet_gaps": """
        1|2024-01-02|2024-01-02|1; 1|2024-01-04|2024-01-30|19; 1|2024-02-01|2024-03-29|42""",
    "idle_assignments": "50|1|True|-",
    "submission_delays": "1|2|1|7|8|8; 2|1|0|-2|-2|-2",
    "stream_billing_adjustments": "10|1|3|2.5|250; 10|2|1|0|-; 30|2|1|2|-",
    "stream_employee_utilization": """
        1|2024-01-01|4.5|1.5|2024-01-01|2024-01-31|10800
        1|2024-03-01|-1|-|2024-03-31|2024-03-31|3600; 1|2024-04-01|1|-|2024-04-01|2024-04-01|-
        1|2024-12-01|-|-|2024-12-04|2024-12-04|-""",
    "select_project_attributes |> WHERE project_id = 50": "50|E|-|-|2024-03-31|-|-|-|0|0",
    "filter_flag |> AGGREGATE count(*) GROUP BY flag": "status|7; manager|3; billable|2; active|1",
    "filter_non_billable_projects |> SELECT project_id": "20",
    "filter_date_range |> SELECT dayofyear(task_date)": "1; 1; 3; 6; 31; 91",
    "join_project_managers": "10|A|1|First Last1; 50|E|1|First Last1",
    "join_billable_entries |> DROP task_date, employee_name": """
        10|1|7200|5|2|4|8; 10|1|1800|5|1|4|4; 10|1|-3600|5|1|4|4; 10|2|-|5|1|4|4""",
    "semi_join_project_class |> AGGREGATE count(*) GROUP BY project_id, project_class": """
        10|billable|6; 20|non_billable|1; 30|billable|1""",
    "lookup_project_hours": "10|A|4.5; 20|B|1.5; 30|-|1; 40|D|3; 50|E|-",
    "lookup_employee_period": "1|3.5|1.5|2024-01-01|2024-03-31|14400",
    "agg_project_hours": "10|4.5; 20|1.5; 30|1; 40|3; -|-",
    "agg_billable_hours": "1|3.5",
    "agg_non_billable_hours": "1|1.5",
    "agg_activity_span": "1|2024-01-01|2024-03-31",
    "agg_allocated_seconds": "1|14400",
    "agg_project_employee_hours |> WHERE project_id = 10": "10|1|3.5; 10|2|-; 10|9|1",
    "agg_representative_rate": "10|4|5; 20|1|0; 40|1|1; 50|1|-; 99|1|1",
    "window_project_total": "10|1|3.5|3.5; 10|2|-|3.5; 30|1|1|1",
    "employee_full_names": "1|First Last1; 2|First Last2; 3|-",
    "seconds_to_hours |> WHERE day(task_date) = 31": """
        2023-12-31|-|-; 2024-01-31|1800|0.5; 2024-03-31|-3600|-1""",
    "billing_amounts": "10|1|3.5|100|350; 10|2|-|-|-; 20|1|1.5|0|0; 40|1|3|1|3",
    "blank_missing_text |> WHERE project_id IN (20, 40)": "20|S1|; 40||",
    "blank_missing_measures |> WHERE project_id >= 40": """
        40|10||2023-12-31||3.0000; 50||2024-03-31|||""",
}


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), **COMPANY_TABLES)


def count_formatted_rows(df):
    def format_value(value):
        if isinstance(value, Decimal | float):
            return f"{float(value) + 0:.10g}"
        return "-" if value is None else str(value)

    return Counter("|".join(map(format_value, row)) for row in df.collect())


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_job_returns_expected_rows(spark, company, case):
    job_name, _, sql_suffix = case.partition(" ")
    result = spark.sql(
        "FROM {result} " + sql_suffix, result=JOBS[job_name](spark, company)
    )
    expected_rows = EXPECTED[case].strip().replace("\n", ";").split(";")
    assert count_formatted_rows(result) == Counter(row.strip() for row in expected_rows)


def test_day_exactly_at_outlier_threshold_is_not_flagged(spark, tmp_path):
    durations = ["8:00:00"] * 3 + ["9:15:00", "6:00:00", "bad"]
    rows = [
        make_entry(1, 1, f"2024-01-0{day}", duration)
        for day, duration in enumerate(durations, 1)
    ]
    source = write_tables(tmp_path, user_details=[make_user(1)], timesheet=rows)
    assert count_formatted_rows(JOBS["unusual_work_days"](spark, source)) == {
        "1|2024-01-05|21600|28800|-8": 1
    }


def test_semi_join_known_users_excludes_null_user_id(spark, tmp_path):
    source = write_tables(tmp_path, user_details=[make_user(1), make_user(None)])
    assert count_formatted_rows(JOBS["semi_join_known_users"](spark, source)) == {
        "1|First|Last1|1": 1
    }
