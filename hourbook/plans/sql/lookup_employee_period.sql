SELECT u.user_id,
       CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours,
       CAST(sum(task_seconds) FILTER (billable = 0 AND utilization = 1) / 3600 AS DECIMAL(20, 4))
         AS non_billable_hours,
       min(task_date) AS first_date, max(task_date) AS last_date,
       CAST(sum(allocated_seconds) FILTER (status = 1) AS BIGINT) AS allocated_seconds
FROM user_details u
LEFT JOIN entries e
       ON e.user_id = u.user_id AND task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
LEFT JOIN project_details USING (project_id)
WHERE active = 1
GROUP BY ALL
