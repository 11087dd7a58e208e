SELECT project_id, project_name, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM project_details LEFT JOIN entries USING (project_id)
GROUP BY ALL
