SELECT project_id, user_id, CAST(sum(copies) AS BIGINT) AS entries,
       CAST(sum(task_seconds * copies) / 3600 AS DECIMAL(20, 4)) AS hours,
       min(task_date) AS first_date, max(task_date) AS last_date
FROM merged_entries
WHERE project_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
