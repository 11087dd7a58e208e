"""Tests for approximate aggregation error bounds and uniform, reproducible audit sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from hourbook.definitions import build_result_sql
from hourbook.plans.estimates import (
    approx_duration_quantiles,
    approx_headcount_rollup,
    billing_audit_sample,
)
from hourbook.schemas import PROJECT_DETAILS
from tests.comparison import count_rows_as_text, connect, query
from tests.tables import (
    format_duration,
    make_entry,
    generate_messy_tables,
    make_project,
    write_tables,
)


def test_approx_headcounts_match_exact_counts_on_messy_tables(spark, messy):
    exact = query(build_result_sql("classification_rollup"), messy)
    exact = exact[(exact.scope == "classification") & (exact.employees > 0)]
    rows = approx_headcount_rollup(spark, messy).collect()
    assert {row[:2]: row.approx_employees for row in rows} == {
        (row.classification, row.period): row.employees for row in exact.itertuples()
    }
    entry_counts = query(
        """SELECT count(*) AS entries FROM timesheet JOIN project_details USING (project_id)
           WHERE user_id IS NOT NULL AND task_date IS NOT NULL""",
        messy,
    )
    assert sum(row.entries for row in rows) == 3 * entry_counts.entries[0]


def test_merged_sketches_do_not_double_count_users(spark):
    timesheet = spark.range(300_000).selectExpr(
        "1 AS project_id",
        "id % 120000 AS user_id",
        "add_months(DATE '2023-12-01', int(id div 100000)) AS task_date",
        *(
            f"NULL AS {name}"
            for name in ("task_hours", "calc_allocated_hours", "status")
        ),
    )
    projects = spark.createDataFrame([make_project(1)], PROJECT_DETAILS)
    result = approx_headcount_rollup(
        spark, {"timesheet": timesheet, "project_details": projects}
    )
    exact = dict.fromkeys(["2023-12", "2024-01", "2024-02", "2023"], 100_000)
    exact |= {"2024": 120_000, "all": 120_000}
    estimates = {row.period: row.approx_employees for row in result.collect()}
    assert estimates == pytest.approx(exact, rel=0.02)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    rows = generate_messy_tables()
    rows["timesheet"] += [
        make_entry(1, 1, worked=format_duration(rng.randrange(90_000)))
        for _ in range(60_000)
    ]
    source = write_tables(tmp_path, **rows)
    durations = query(
        """SELECT project_id, list(task_seconds) AS seconds
           FROM entries JOIN project_details USING (project_id)
           WHERE task_seconds IS NOT NULL GROUP BY ALL ORDER BY project_id""",
        source,
    )
    estimates = sorted(approx_duration_quantiles(spark, source).collect())
    assert [row.project_id for row in estimates] == list(durations.project_id)
    for row, seconds in zip(estimates, map(np.array, durations.seconds)):
        assert (row.entries, row.max_seconds) == (len(seconds), seconds.max())
        for probability, value in zip((0.5, 0.9, 0.99), row[2:5]):
            assert value in seconds
            assert (seconds < value).sum() <= (probability + 0.002) * len(seconds) + 1
            assert (seconds <= value).sum() >= (probability - 0.002) * len(seconds) - 1


def test_sample_is_drawn_without_replacement_from_every_billable_project(spark, messy):
    with connect(messy) as connection:
        population = connection.sql(
            """SELECT project_id, user_id, task_date, task_seconds
               FROM entries JOIN project_details USING (project_id)
               WHERE billable = 1 AND task_seconds IS NOT NULL"""
        ).fetchall()
    sample = billing_audit_sample(spark, messy).collect()
    assert Counter((row.project_id, *row[2:5]) for row in sample) <= Counter(population)
    assert sorted((*row[:2], *row[5:]) for row in sample) == [
        (project_id, draw, size, size / min(size, 20))
        for project_id, size in sorted(
            Counter(entry[0] for entry in population).items()
        )
        for draw in range(1, min(size, 20) + 1)
    ]


def test_sample_depends_on_seed_not_row_order(spark, messy, tmp_path):
    rows = generate_messy_tables()
    reordered = write_tables(tmp_path, **rows | {"timesheet": rows["timesheet"][::-1]})
    sample = count_rows_as_text(billing_audit_sample(spark, messy))
    assert count_rows_as_text(billing_audit_sample(spark, reordered)) == sample
    assert count_rows_as_text(billing_audit_sample(spark, messy, seed=43)) != sample


def test_duplicate_and_unique_entries_have_equal_sampling_probability(spark, tmp_path):
    user_ids = [1] * 30 + [2] * 3 + [3] + list(range(10, 36))
    source = write_tables(
        tmp_path,
        project_details=[make_project(n) for n in range(1000)],
        timesheet=[make_entry(n, user_id) for n in range(1000) for user_id in user_ids],
    )
    sample_counts = Counter(
        row.user_id for row in billing_audit_sample(spark, source).collect()
    )
    for user_id in (1, 2, 3):
        fraction = user_ids.count(user_id) / len(user_ids)
        variance = (
            1000
            * 20
            * fraction
            * (1 - fraction)
            * (len(user_ids) - 20)
            / (len(user_ids) - 1)
        )
        assert sample_counts[user_id] == pytest.approx(
            1000 * 20 * fraction, abs=4 * variance**0.5
        )
