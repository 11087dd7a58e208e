SELECT user_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
       CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours,
       CAST(sum(task_seconds) FILTER (billable = 0 AND utilization = 1) / 3600 AS DECIMAL(20, 4))
         AS non_billable_hours,
       min(task_date) AS first_date, max(task_date) AS last_date,
       CAST(sum(allocated_seconds) FILTER (status = 1) AS BIGINT) AS allocated_seconds
FROM entries JOIN user_details USING (user_id) LEFT JOIN project_details USING (project_id)
WHERE active = 1 AND task_date IS NOT NULL
GROUP BY ALL
