SELECT 'status' AS flag, project_id, user_id, task_date FROM timesheet WHERE status = 1
UNION ALL SELECT 'manager', project_id, user_id, NULL FROM project_user_mapping WHERE manager = 1
UNION ALL SELECT 'billable', project_id, NULL, NULL FROM project_details WHERE billable = 1
UNION ALL SELECT 'active', NULL, user_id, NULL FROM user_details WHERE active = 1
