SELECT user_id, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries JOIN project_details USING (project_id)
WHERE billable = 1 AND task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
