SELECT 'user_details' AS "table", count(*) AS row_count FROM user_details
UNION ALL SELECT 'project_details', count(*) FROM project_details
UNION ALL SELECT 'project_user_mapping', count(*) FROM project_user_mapping
UNION ALL SELECT 'timesheet', count(*) FROM timesheet
