SELECT e.project_id, e.user_id,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN a.user_id IS NULL THEN 'not_assigned'
            ELSE 'no_rate' END AS reason,
       count(*) AS entries, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours,
       min(task_date) AS first_date, max(task_date) AS last_date
FROM entries e
JOIN project_details USING (project_id)
LEFT JOIN user_details u USING (user_id)
LEFT JOIN assignments a USING (project_id, user_id)
WHERE billable = 1 AND e.user_id IS NOT NULL AND (u.user_id IS NULL OR hourly_rate IS NULL)
GROUP BY ALL
