SELECT project_id, user_id, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours, hourly_rate,
       CAST(sum(task_seconds * hourly_rate) / 3600 AS DECIMAL(24, 6)) AS amount
FROM entries JOIN assignments USING (project_id, user_id)
GROUP BY ALL
