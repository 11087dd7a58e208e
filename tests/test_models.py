"""Tests for ML jobs: deterministic outputs, accuracy on held-out data and data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourbook.models.classification import suggest_project_classification
from hourbook.models.forecast import forecast_project_hours
from hourbook.models.overrun import predict_project_overrun
from hourbook.models.rates import suggest_hourly_rates
from hourbook.models.recommend import recommend_staffing
from hourbook.models.staffing_plan import propose_staffing_plan
from hourbook.models.work_patterns import PATTERN_FEATURES, cluster_work_patterns
from tests.comparison import count_rows_as_text, assert_matches_sql, query
from tests.tables import make_entry, make_project, make_user, write_tables

FORECAST_FACTS_SQL = """
WITH weeks AS (
  SELECT project_id, coalesce(sum(task_seconds), 0) / 3600 / 4 AS baseline_hours,
         DATE '2024-12-02' + unnest([0, 7, 14, 21]) AS week_start
  FROM entries JOIN project_details USING (project_id)
  WHERE task_date BETWEEN DATE '2024-11-04' AND DATE '2024-12-01'
  GROUP BY project_id
)
SELECT w.project_id, week_start, baseline_hours,
       coalesce(sum(task_seconds), 0) / 3600 AS actual_hours
FROM weeks w
LEFT JOIN entries e
       ON e.project_id = w.project_id AND task_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
"""

OVERRUN_FACTS_SQL = """
SELECT project_id, coalesce(sum(task_seconds), 0) / 3600 > total_hours AS overran
FROM project_details LEFT JOIN entries USING (project_id)
WHERE total_hours > 0 AND start_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND (end_date IS NULL OR end_date >= DATE '2024-07-01')
GROUP BY project_id, total_hours
"""

KNOWN_RATES_SQL = """
SELECT project_id, user_id, min(hourly_rate) FILTER (hourly_rate > 0) AS known_rate
FROM project_user_mapping JOIN project_details USING (project_id)
WHERE billable = 1 AND user_id IS NOT NULL
GROUP BY ALL
"""

WORK_PATTERNS_SQL = """
SELECT user_id, sum(task_seconds) / 3600 / count(DISTINCT task_date) AS hours_per_day,
       count(*) / count(DISTINCT task_date) AS entries_per_day,
       sum(if(billable = 1, task_seconds, 0)) / sum(task_seconds) AS billable_share,
       sum(if(isodow(task_date) > 5, task_seconds, 0)) / sum(task_seconds) AS weekend_share
FROM entries JOIN user_details USING (user_id) LEFT JOIN project_details USING (project_id)
WHERE year(task_date) = 2024 AND task_seconds > 0
GROUP BY ALL
"""

CANDIDATES_SQL = """
WITH history AS (
  SELECT DISTINCT project_id, user_id, end_date
  FROM timesheet JOIN user_details USING (user_id) JOIN project_details USING (project_id)
  WHERE active = 1 AND billable = 1 AND task_date < DATE '2024-10-01'
), later AS (
  SELECT DISTINCT project_id, user_id, true AS joined FROM timesheet
  WHERE task_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
)
SELECT user_id, project_id, joined IS NOT NULL AS joined
FROM (SELECT DISTINCT user_id FROM history)
JOIN (SELECT DISTINCT project_id, end_date FROM history)
  ON end_date IS NULL OR end_date >= DATE '2024-10-01'
ANTI JOIN history USING (project_id, user_id)
LEFT JOIN later USING (project_id, user_id)
"""


def collect_by_key(df, column, num_key_columns=1):
    return {row[:num_key_columns]: row[column] for row in df.collect()}


@pytest.mark.parametrize(
    ("job", "facts", "learned", "valid"),
    [
        (
            forecast_project_hours,
            FORECAST_FACTS_SQL,
            "forecast_hours",
            "BETWEEN 0 AND 1e9",
        ),
        (predict_project_overrun, OVERRUN_FACTS_SQL, "risk", "BETWEEN 0 AND 1"),
        (
            suggest_hourly_rates,
            KNOWN_RATES_SQL,
            "suggested_rate",
            "BETWEEN 0.001 AND 1e9",
        ),
        (cluster_work_patterns, WORK_PATTERNS_SQL, "cluster", "BETWEEN 0 AND 3"),
    ],
    ids=["forecast", "overrun", "rates", "patterns"],
)
def test_deterministic_columns_match_sql_on_messy_tables(
    spark, messy, job, facts, learned, valid
):
    result = job(spark, messy)
    assert_matches_sql(
        result.where(f"{learned} {valid}").drop(learned), facts, messy, False
    )


def test_forecast_outperforms_baseline(spark, large_company):
    forecasts = forecast_project_hours(spark, large_company).toPandas()
    errors = (
        forecasts[["forecast_hours", "baseline_hours"]]
        .sub(forecasts.actual_hours, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_hours < 0.95 * errors.baseline_hours


def test_forecast_learns_from_old_history_across_training_set_sizes(spark, tmp_path):
    def get_mean_forecast(num_old_projects):
        """Return the mean forecast for project 0, which has four weeks of history.

        The other projects ran years earlier and halved their weekly hours after four weeks.
        """
        mondays = [date(2024, 12, 2) - timedelta(weeks=n) for n in range(1, 200)]
        rows = [make_entry(0, 1, day, "40:00:00") for day in mondays[:4]]
        for n in range(1, num_old_projects + 1):
            rows += [make_entry(n, 1, day, "40:00:00") for day in mondays[156:160]]
            rows += [make_entry(n, 1, day, "20:00:00") for day in mondays[152:156]]
        projects = [make_project(n) for n in range(num_old_projects + 1)]
        source_dir = tmp_path / str(num_old_projects)
        source = write_tables(source_dir, project_details=projects, timesheet=rows)
        return (
            forecast_project_hours(spark, source)
            .agg(F.avg("forecast_hours"))
            .first()[0]
        )

    no_history, one_project, many_projects = map(get_mean_forecast, (0, 1, 30))
    assert no_history == 40 and 40 > one_project > many_projects > 5


def test_risk_ranks_overrun_projects_higher(spark, large_company):
    ended_projects = query(
        "SELECT * FROM project_details WHERE year(end_date) < 2025", large_company
    )
    scored = (
        predict_project_overrun(spark, large_company).toPandas().merge(ended_projects)
    )
    positive_scores, negative_scores = (
        scored.risk[scored.overran == label].to_numpy() for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.7


def test_risk_defaults_to_one_half_without_finished_projects(spark, tmp_path):
    source = write_tables(
        tmp_path, project_details=[make_project(1, hours=5, start="2024-01-01")]
    )
    assert predict_project_overrun(spark, source).collect() == [(1, False, 0.5)]


@pytest.mark.parametrize(
    ("kinds", "suggestions"),
    [
        ([None, " "], [None, None]),
        (["A", None, None, None], [None, "a", "a", "a"]),
        (["A", "B"], ["b", "a"]),
    ],
)
def test_classification_handles_few_or_no_labels(spark, tmp_path, kinds, suggestions):
    projects = [make_project(n, kind=label) for n, label in enumerate(kinds)]
    result = suggest_project_classification(
        spark, write_tables(tmp_path, project_details=projects)
    )
    assert [row.suggestion for row in sorted(result.collect())] == suggestions


def test_classification_predicts_rare_labels_at_high_cardinality(spark, tmp_path):
    labels = [label for label in range(150) for _ in range(12 if label < 100 else 6)]
    projects = [
        make_project(n, hours=100 + 10 * label, kind=f"k{label}")
        for n, label in enumerate(labels)
    ]
    result = suggest_project_classification(
        spark, write_tables(tmp_path, project_details=projects)
    )
    assert all(row.suggestion == row.label for row in result.collect())


def test_single_known_rate_is_used_for_all_predictions_except_its_own(spark, tmp_path):
    mapping = [(1, n, 0, "80" if n == 0 else "0") for n in range(20)]
    source = write_tables(
        tmp_path, project_details=[make_project(1)], project_user_mapping=mapping
    )
    suggested_rates = [
        row[-1] for row in sorted(suggest_hourly_rates(spark, source).collect())
    ]
    assert suggested_rates == [None] + [pytest.approx(80)] * 19


def test_clustering_converges_with_low_inertia(spark, medium_company):
    users = cluster_work_patterns(spark, medium_company).toPandas()
    features = users[list(PATTERN_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(users.cluster).mean().to_numpy()
    distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.cluster).mean() >= 0.99
    assert distances.min(axis=1).sum() < 0.45 * (scaled_features**2).sum().sum()


def test_clustering_raises_when_not_converged(spark, medium_company, monkeypatch):
    monkeypatch.setattr("hourbook.models.work_patterns.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_work_patterns(spark, medium_company)


@pytest.mark.parametrize(
    "durations", [["1:0:0"], ["1:0:0"] * 3, ["1:0:0", "2:0:0"] * 3]
)
def test_identical_patterns_are_assigned_to_same_cluster(spark, tmp_path, durations):
    source = write_tables(
        tmp_path,
        user_details=[make_user(n) for n in range(len(durations))],
        timesheet=[
            make_entry(1, n, worked=duration) for n, duration in enumerate(durations)
        ],
    )
    clusters = [
        row.cluster for row in sorted(cluster_work_patterns(spark, source).collect())
    ]
    assignments = set(zip(durations, clusters, strict=True))
    assert len(assignments) == len(set(durations)) == len(set(clusters))


def get_validated_recommendations(spark, source):
    """Return recommendations and all candidates after validating each user's ranked list."""
    candidates = query(CANDIDATES_SQL, source)
    recommendations = recommend_staffing(spark, source).toPandas()
    assert len(
        recommendations.merge(candidates).drop_duplicates(["user_id", "project_id"])
    ) == len(recommendations)
    expected_counts = {
        user_id: min(count, 5) for user_id, count in Counter(candidates.user_id).items()
    }
    assert Counter(recommendations.user_id) == expected_counts
    ranked = recommendations.sort_values(
        ["score", "project_id"], ascending=[False, True]
    )
    assert (ranked.groupby("user_id").cumcount() + 1 == ranked.place).all()
    return recommendations, candidates


def test_recommendations_include_all_candidates_when_fewer_than_top_n(spark, messy):
    recommendations, _ = get_validated_recommendations(spark, messy)
    assert 0 < recommendations.groupby("user_id").size().min() < 5


def test_staffing_plan_prioritizes_existing_assignments_then_urgency(spark, tmp_path):
    mondays = [date(2024, 12, 9) + timedelta(weeks=n) for n in range(4)]
    source = write_tables(
        tmp_path,
        user_details=[make_user(1), make_user(2), make_user(3), make_user(4, active=0)],
        project_details=[
            make_project(10, hours=120 + 2 * 55, end="2025-01-14"),
            make_project(20, hours=30, end="2025-01-03"),
            make_project(30, hours=1000, end="2025-01-02", billable=0),
            make_project(40, hours=1000, end="2024-12-31"),
            make_project(50, hours=1000, start="2025-02-01"),
        ],
        project_user_mapping=[(10, 1, 0, None), (10, 2, 0, None), (40, 3, 0, None)],
        timesheet=[make_entry(10, 1, day, "30:00:00") for day in mondays]
        + [make_entry(40, 3, day, "40:00:00") for day in mondays],
    )
    # User 3 is fully available: project 40 has ended and overdue_days=0 allows no grace period.
    plan = propose_staffing_plan(spark, source, overdue_days=0)
    assert count_rows_as_text(plan.drop("billable", "end_date")) == Counter(
        [
            ("10", "2", "25", "True", "40", "25"),
            ("20", "3", "30", "False", "40", "30"),
            ("30", "3", "10", "False", "40", "1000"),
            ("30", "2", "15", "False", "40", "1000"),
            ("30", "1", "10", "False", "10", "1000"),
        ]
    )


def test_staffing_plan_prioritizes_overdue_work_and_fills_capacity_with_billable_hours(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        user_details=[make_user(1)],
        project_details=[
            make_project(1, hours=50),
            make_project(2, hours=20, end="2025-12-31"),
            make_project(3, hours=7, end="2024-12-30"),
            make_project(4, hours=3, end="2024-12-04"),
            make_project(5, hours=100, end="2024-12-03"),
            make_project(6, hours=50, billable=0),
        ],
    )
    plan = propose_staffing_plan(spark, source).select(
        "project_id", "hours", "short_hours"
    )
    assert sorted(plan.collect()) == [
        (1, 9, 1),
        (2, 20, 1),
        (3, 7, 7),
        (4, 3, 3),
        (6, 1, 1),
    ]


def test_staffing_plan_respects_user_capacity_and_project_budgets(
    spark, medium_company, many_partitions
):
    plan = propose_staffing_plan(spark, medium_company).toPandas()
    assert plan.hours.min() > 0 and not plan.duplicated(["project_id", "user_id"]).any()
    available_hours_sql = """
        SELECT user_id, 40 - coalesce(sum(task_seconds) FILTER (
          task_date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'
          AND start_date <= DATE '2024-12-31' AND end_date > DATE '2024-12-31'), 0) / 14400 AS most
        FROM user_details LEFT JOIN entries USING (user_id)
        LEFT JOIN project_details USING (project_id)
        WHERE active = 1 GROUP BY user_id"""
    remaining_budget_sql = """
        SELECT project_id, total_hours - coalesce(
          sum(task_seconds) FILTER (task_date <= DATE '2024-12-31'), 0) / 3600 AS most
        FROM project_details LEFT JOIN entries USING (project_id)
        GROUP BY project_id, total_hours"""
    for key, sql in (
        ("user_id", available_hours_sql),
        ("project_id", remaining_budget_sql),
    ):
        allocated = plan.groupby(key, as_index=False).hours.sum()
        allocated = allocated.merge(query(sql, medium_company), how="left")
        assert (allocated.hours <= allocated.most).all()
