WITH days AS (
  SELECT user_id, DATE '2024-01-01' + CAST(unnest(range(91)) AS INTEGER) AS as_of
  FROM user_details WHERE active = 1
)
SELECT d.user_id, as_of,
       CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours,
       CAST(sum(task_seconds) FILTER (billable = 0 AND utilization = 1) / 3600 AS DECIMAL(20, 4))
         AS non_billable_hours,
       CAST(count(DISTINCT task_date) AS INTEGER) AS days_worked
FROM days d
LEFT JOIN entries e ON e.user_id = d.user_id AND task_date BETWEEN as_of - 27 AND as_of
LEFT JOIN project_details USING (project_id)
GROUP BY ALL
