"""Job registry, keyed by name. Each job takes a session, a source and keyword-only parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hourbook.loading import extract, merges, months, uploads
from hourbook.models import (
    classification,
    forecast,
    overrun,
    rates,
    recommend,
    staffing_plan,
    work_patterns,
)
from hourbook.network import communities, components, rank, similar_teams
from hourbook.plans import (
    attendance,
    billing,
    closing,
    estimates,
    overhead,
    pages,
    portfolio,
    projects,
    quality,
    reports,
    requests,
    steps,
    utilization,
    workbook,
)
from hourbook.streaming import changes, entries, plan_alerts, turnaround

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    reports.report_project_summary,
    reports.report_employee_utilization,
    reports.report_project_billing,
    reports.report_member_billing,
    reports.report_refresh_all,
    workbook.publish_report_workbook,
    pages.project_summary_pages,
    requests.utilization_for_requests,
    steps.select_project_attributes,
    steps.filter_flag,
    steps.filter_non_billable_projects,
    steps.filter_date_range,
    steps.join_project_managers,
    steps.join_billable_entries,
    steps.semi_join_project_class,
    steps.semi_join_known_users,
    steps.lookup_project_hours,
    steps.lookup_employee_period,
    steps.agg_project_hours,
    steps.agg_billable_hours,
    steps.agg_non_billable_hours,
    steps.agg_activity_span,
    steps.agg_allocated_seconds,
    steps.agg_project_employee_hours,
    steps.agg_representative_rate,
    steps.window_project_total,
    steps.sort_projects_by_name,
    steps.employee_full_names,
    steps.seconds_to_hours,
    steps.billing_amounts,
    steps.blank_missing_text,
    steps.blank_missing_measures,
    quality.normalize_durations,
    quality.source_quality_audit,
    quality.duplicate_entries,
    quality.work_outside_project_dates,
    quality.hours_reconciliation,
    billing.monthly_invoice_lines,
    billing.rate_validity_periods,
    billing.unbilled_work,
    billing.billing_overcount_by_project,
    billing.sow_consumption,
    billing.closed_month_restatements,
    closing.close_billing_month,
    overhead.allocate_overhead_hours,
    projects.project_budget_burn,
    projects.project_overrun_dates,
    projects.classification_rollup,
    projects.top_project_contributors,
    projects.project_staff_turnover,
    portfolio.manager_portfolio,
    utilization.utilization_monthly,
    utilization.utilization_rolling,
    utilization.allocation_variance,
    attendance.weekly_timesheet_grid,
    attendance.missing_timesheet_gaps,
    attendance.idle_assignments,
    attendance.submission_delays,
    attendance.unusual_work_days,
    estimates.approx_headcount_rollup,
    estimates.approx_duration_quantiles,
    estimates.billing_audit_sample,
    extract.extract_source_tables,
    uploads.ingest_timesheet_uploads,
    months.load_timesheet_by_month,
    merges.merge_timesheet_changes,
    merges.refresh_member_hours,
    merges.merge_rate_changes,
    entries.stream_project_hours,
    entries.stream_employee_utilization,
    entries.stream_overbooked_days,
    changes.stream_billing_adjustments,
    changes.stream_change_activity,
    plan_alerts.stream_plan_alerts,
    turnaround.stream_status_turnaround,
    components.staffing_components,
    rank.key_person_rank,
    communities.working_communities,
    similar_teams.similar_project_teams,
    forecast.forecast_project_hours,
    overrun.predict_project_overrun,
    classification.suggest_project_classification,
    rates.suggest_hourly_rates,
    work_patterns.cluster_work_patterns,
    recommend.recommend_staffing,
    staffing_plan.propose_staffing_plan,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
