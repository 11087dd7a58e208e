"""Tests for the standard reports against hand-calculated expected values."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourbook import open_tables
from hourbook.plans import reports
from hourbook.plans.pages import project_summary_pages
from hourbook.plans.requests import utilization_for_requests
from hourbook.plans.steps import sort_projects_by_name
from tests.comparison import count_rows_as_text
from tests.tables import make_project, make_user, worked_example, write_tables

JANUARY = {"start": "2024-01-01", "end": "2024-01-31"}
NAMES_IN_ORDER = [
    None,
    "",
    " z",
    "a b",
    "Ab",
    "ábc",
    "ABD",
    "beta 10",
    "Beta 9",
    "Zeta",
    "Ωmega",
]


@pytest.fixture(scope="module")
def named_projects(tmp_path_factory):
    ids = range(len(NAMES_IN_ORDER), 0, -1)
    return write_tables(
        tmp_path_factory.mktemp("named"),
        user_details=[make_user(1)],
        project_details=sorted(
            make_project(n, name=name) for n, name in zip(ids, NAMES_IN_ORDER)
        ),
        project_user_mapping=[(n, 1, 1, None) for n in ids],
    )


def test_project_summary(spark, example):
    gamma_fields = ("2024-02-01", "2024-03-31", "Hourly", "900.00", "1", "1", "")
    assert count_rows_as_text(
        reports.report_project_summary(spark, example)
    ) == Counter(
        [
            ("alpha", "SOW-1", "100", "Ada Lane")
            + ("2024-01-01", "2024-06-30", "Fixed", "5000.00", "1", "1", "8.8333"),
            ("Beta", "", "", None, "2024-01-01", None, "", None, "0", "1", "25.0000"),
            ("Gamma", "SOW-3", "40", "Ben Moss", *gamma_fields),
            ("Gamma", "SOW-3", "40", "Dee Nash", *gamma_fields),
        ]
    )


def test_employee_utilization(spark, example):
    assert count_rows_as_text(
        reports.report_employee_utilization(spark, example, **JANUARY)
    ) == Counter(
        [
            ("Ada Lane", "3.5000", "25.0000", "2024-01-01", "2024-01-31", "28800"),
            ("Ben Moss", "1.0000", "", "2024-01-05", "2024-01-20", "43200"),
            (None, "", "0.0000", "2024-01-16", "2024-01-17", ""),
            ("Ada Lane", "", "", "", "", ""),
        ]
    )


def test_reversed_period_returns_blank_measures(spark, example):
    report = reports.report_employee_utilization(
        spark, example, start="2024-2-1", end="2024-1-1"
    )
    assert [row[1:] for row in report.collect()] == [("",) * 5] * 4


def test_legacy_billing_counts_hours_once_per_mapping_row(spark, example):
    assert count_rows_as_text(
        reports.report_project_billing(spark, example)
    ) == Counter(
        [
            ("alpha", "Ada Lane", "9.0000", "450.000000", "11.6667"),
            ("alpha", "Ben Moss", "0.6667", "33.333333", "11.6667"),
            ("alpha", "Dee Nash", "2.0000", "100.000000", "11.6667"),
        ]
    )


def test_member_billing_reports_actual_hours_and_unassigned_work(spark, example):
    assert count_rows_as_text(reports.report_member_billing(spark, example)) == Counter(
        [
            ("alpha", "Ada Lane", "4.5000", "540.000000", "5.8333"),
            ("alpha", "Ben Moss", "0.3333", "16.666667", "5.8333"),
            ("alpha", "Dee Nash", "1.0000", None, "5.8333"),
            ("Omega", "Ben Moss", "0.6667", None, "0.6667"),
            ("Omega", None, None, None, "0.6667"),
        ]
    )


def test_sorting_and_pagination_use_same_order(spark, named_projects, many_partitions):
    projects = sort_projects_by_name(spark, named_projects).collect()
    assert [row.project_name for row in projects] == NAMES_IN_ORDER
    pages = sorted(project_summary_pages(spark, named_projects, page_size=4).collect())
    assert [(row.position, row.page, row.project_name) for row in pages] == [
        (n + 1, n // 4 + 1, name) for n, name in enumerate(NAMES_IN_ORDER)
    ]


@pytest.mark.parametrize(
    "job", [reports.report_employee_utilization, reports.report_refresh_all]
)
@pytest.mark.parametrize("end", [None, "", "2024-02-30", "31/01/2024"])
def test_invalid_date_is_rejected_before_writing(spark, example, output, job, end):
    with pytest.raises(ValueError, match="end must be"):
        job(spark, example, start="2024-01-01", end=end, output=output)
    assert not Path(output).exists()


def test_duplicate_report_destination_is_rejected(spark, example):
    with pytest.raises(ValueError, match="of its own"):
        reports.report_refresh_all(spark, example, billing_name="project_summary")


def test_sources_are_cast_to_declared_schema(spark):
    users_df = spark.sql(
        "SELECT true AS Active, 'B' AS last_name, 'A' AS first_name, 1 AS USER_ID, 0"
    )
    conformed_df = open_tables(spark, {"user_details": users_df}).users
    assert conformed_df.dtypes[0] == ("user_id", "bigint")
    assert conformed_df.collect() == [(1, "A", "B", 1)]


def test_utilization_request_supports_maximum_date_range(spark, tmp_path):
    requests = [(1, "0001-01-01", "9999-12-31"), (2, "2024-01-31", "2024-02-01")]
    source = write_tables(tmp_path, **worked_example(), report_requests=requests)
    result = utilization_for_requests(spark, source).filter("user_id = 1")
    assert count_rows_as_text(result.select("request_id", "billable_hours")) == Counter(
        [("1", "4.5000"), ("2", "2.5000")]
    )
