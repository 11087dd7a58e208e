SELECT project_id, user_id, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries
GROUP BY ALL
