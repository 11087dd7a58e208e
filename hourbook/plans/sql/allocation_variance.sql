WITH months AS (
  SELECT user_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
         count(task_seconds - allocated_seconds) AS compared, count(*) AS used,
         sum(task_seconds) FILTER (allocated_seconds IS NOT NULL) AS worked,
         sum(allocated_seconds) FILTER (task_seconds IS NOT NULL) AS allocated
  FROM entries JOIN user_details USING (user_id)
  WHERE status = 1 AND active = 1 AND task_date IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, month, compared, used - compared AS skipped,
       CAST(worked / 3600 AS DECIMAL(20, 4)) AS worked_hours,
       CAST(allocated / 3600 AS DECIMAL(20, 4)) AS allocated_hours,
       CAST((worked - allocated) / 3600 AS DECIMAL(20, 4)) AS variance_hours,
       if(allocated > 0, worked / allocated, NULL) AS load_ratio
FROM months
