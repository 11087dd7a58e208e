"""Tests for JDBC reads, using Derby embedded in Spark's JVM so that no server is needed."""

import json
from collections import Counter
from datetime import date, timedelta
from uuid import uuid4

import pytest

from hourbook import Database
from hourbook.plans.reports import report_member_billing
from hourbook.plans.steps import filter_date_range
from hourbook.schemas import SCHEMAS
from hourbook.sources.jdbc import build_partition_predicates
from tests.comparison import count_rows_as_text
from tests.tables import make_entry, worked_example


def create_embedded_database(spark, tables, *statements, **column_types) -> str:
    """Create an in-memory database with the given rows, and return its URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for name, rows in tables.items():
        types = {field.name: field.dataType.simpleString() for field in SCHEMAS[name]}
        columns = ", ".join(
            f"{c} {column_types.get(c, dtype)}" for c, dtype in types.items()
        )
        ddl = f"CREATE TABLE {name} ({columns.replace('string', 'varchar(99)')})"
        connection.createStatement().execute(ddl)
        placeholders = ", ".join("?" * len(types))
        insert = connection.prepareStatement(
            f"INSERT INTO {name} VALUES ({placeholders})"
        )
        for row in rows:
            for position, value in enumerate(row, 1):
                insert.setString(position, None if value is None else str(value))
            insert.execute()
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return url


@pytest.fixture(scope="module")
def database(spark):
    return Database(create_embedded_database(spark, worked_example()), slices=3)


def test_report_is_identical_for_jdbc_and_file_sources(spark, database, example):
    from_database, from_files = (
        report_member_billing(spark, s) for s in (database, example)
    )
    assert count_rows_as_text(from_database) == count_rows_as_text(from_files)


@pytest.mark.parametrize(("slice_by", "tasks"), [(None, 1), ("project_id", 3)])
def test_query_is_pushed_down_to_database(spark, database, slice_by, tasks):
    query = (
        "SELECT project_id, COUNT(*) AS n FROM project_user_mapping GROUP BY project_id"
    )
    result = database.read_query(spark, query, "project_id bigint, n bigint", slice_by)
    assert result.rdd.getNumPartitions() == tasks
    assert result.dtypes == [("project_id", "bigint"), ("n", "bigint")]
    assert sorted(result.collect()) == [(10, 2), (20, 1), (30, 2), (40, 1)]


def test_partitioned_read_does_not_drop_or_duplicate_rows(spark):
    user_ids = [None, 0, -1, -2, 7, -(2**63), 2**63 - 1]
    days = [None, None, "0001-01-01", "9999-12-31", "2024-01-02", *["2024-01-03"] * 5]
    rows = [
        make_entry(1, user_id, day, "", None) for user_id in user_ids for day in days
    ]
    url = create_embedded_database(spark, {"timesheet": rows})
    expected = Counter(tuple(v if v is None else str(v) for v in row) for row in rows)
    for num_partitions in (1, 4, 16):
        timesheet = Database(url, slices=num_partitions).read_table(spark, "timesheet")
        assert timesheet.rdd.getNumPartitions() >= num_partitions
        assert count_rows_as_text(timesheet) == expected


def test_id_partitioning_preserves_null_and_extreme_ids(spark):
    user_ids = [None, 0, 0, -1, -(2**63), 2**63 - 1]
    url = create_embedded_database(
        spark, {"project_user_mapping": [(1, n, 0, None) for n in user_ids]}
    )
    mapping = Database(url, slices=3).read_table(spark, "project_user_mapping")
    assert mapping.rdd.getNumPartitions() == 3
    assert Counter(row.user_id for row in mapping.collect()) == Counter(user_ids)


def test_partition_bounds_use_row_counts_not_date_range():
    counts = {date(2024, 1, 1) + timedelta(n): 100 for n in range(20)}
    assert build_partition_predicates(
        counts | {date(2004, 1, 1): 1, date(2942, 1, 1): 1}, 2
    ) == [
        "task_date IS NOT NULL AND task_date < {d '2024-01-11'}",
        "task_date >= {d '2024-01-11'}",
        "task_date IS NULL",
    ]


def test_time_and_boolean_columns_are_read_as_strings_and_integers(spark):
    rows = {"timesheet": [make_entry(1, 2, worked="07:30:00", status="true")]}
    url = create_embedded_database(
        spark, rows, task_hours="time", status="boolean", user_id="int"
    )
    (row,) = Database(url).read_table(spark, "timesheet").collect()
    assert row == (1, 2, date(2024, 1, 10), "07:30:00", None, 1)


def test_database_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "opensesame" not in repr(
        Database("jdbc:x:y?p=opensesame", {"password": "opensesame"})
    )


def test_date_range_includes_entire_end_date_for_timestamp_column(spark):
    times = ["01-09 23:59:59", "01-10 00:00:00", "01-31 18:30:00", "02-01 00:00:00"]
    rows = {
        "timesheet": [make_entry(1, n, f"2024-{time}") for n, time in enumerate(times)]
    }
    source = Database(
        create_embedded_database(spark, rows, task_date="timestamp"), slices=2
    )
    result = filter_date_range(
        spark, source, start="2024-01-10", end="2024-01-31"
    ).collect()
    assert sorted(row[1:3] for row in result) == [
        (1, date(2024, 1, 10)),
        (2, date(2024, 1, 31)),
    ]
