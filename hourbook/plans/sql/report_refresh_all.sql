SELECT 'project_summary' AS report, count(*) AS row_count
FROM project_user_mapping JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE manager = 1
UNION ALL
SELECT 'employee_utilization', count(*) FROM user_details WHERE active = 1
UNION ALL
SELECT 'project_billing', count(DISTINCT (project_id, user_id))
FROM timesheet JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE billable = 1 AND project_id IN (SELECT project_id FROM project_user_mapping)
