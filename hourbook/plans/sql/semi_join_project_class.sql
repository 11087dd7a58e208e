SELECT *, 'billable' AS project_class FROM timesheet
WHERE project_id IN (SELECT project_id FROM project_details WHERE billable = 1)
UNION ALL
SELECT *, 'non_billable' FROM timesheet
WHERE project_id IN (SELECT project_id FROM project_details WHERE billable = 0 AND utilization = 1)
