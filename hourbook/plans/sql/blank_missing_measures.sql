SELECT project_id,
       coalesce(CAST(total_hours AS VARCHAR), '') AS total_hours,
       coalesce(CAST(start_date AS VARCHAR), '') AS start_date,
       coalesce(CAST(end_date AS VARCHAR), '') AS end_date,
       coalesce(CAST(budget AS VARCHAR), '') AS budget,
       coalesce(CAST(CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS VARCHAR), '') AS hours
FROM project_details LEFT JOIN entries USING (project_id)
GROUP BY ALL
