WITH periods AS (
  SELECT request_id, TRY_CAST(start_text AS DATE) AS first_day,
         TRY_CAST(end_text AS DATE) AS final_day
  FROM report_requests
  WHERE regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND year(first_day) >= 1 AND year(final_day) >= 1
)
SELECT request_id, u.user_id,
       CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours,
       CAST(sum(task_seconds) FILTER (billable = 0 AND utilization = 1) / 3600 AS DECIMAL(20, 4))
         AS non_billable_hours,
       min(task_date) AS first_date, max(task_date) AS last_date,
       CAST(sum(allocated_seconds) FILTER (status = 1) AS BIGINT) AS allocated_seconds
FROM periods
JOIN user_details u ON active = 1
LEFT JOIN entries e ON e.user_id = u.user_id AND task_date BETWEEN first_day AND final_day
LEFT JOIN project_details USING (project_id)
GROUP BY ALL
