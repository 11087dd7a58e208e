SELECT coalesce(strftime(task_date, '%Y-%m'), 'undated') AS month,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN active IS DISTINCT FROM 1 THEN 'inactive_user'
            WHEN p.project_id IS NULL THEN 'unknown_project'
            WHEN billable = 1 THEN 'billable'
            WHEN billable = 0 AND utilization = 1 THEN 'non_billable'
            ELSE 'uncounted_project' END AS bucket,
       count(*) AS entries, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries
LEFT JOIN user_details u USING (user_id)
LEFT JOIN project_details p USING (project_id)
GROUP BY ALL
