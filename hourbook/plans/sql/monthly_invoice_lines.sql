WITH rates AS (
  SELECT * FROM rate_changes
  WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND effective_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY project_id, user_id, effective_date ORDER BY change_id DESC) = 1
), billed AS (
  SELECT project_id, user_id, task_date, task_seconds
  FROM entries JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE billable = 1 AND task_date IS NOT NULL AND task_seconds IS NOT NULL
)
SELECT b.project_id, b.user_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours,
       CAST(sum(if(hourly_rate IS NULL, task_seconds, 0)) / 3600 AS DECIMAL(20, 4))
         AS unpriced_hours,
       CAST(sum(task_seconds * hourly_rate) / 3600 AS DECIMAL(24, 6)) AS amount
FROM billed b
ASOF LEFT JOIN rates r
  ON b.project_id = r.project_id AND b.user_id = r.user_id AND b.task_date >= r.effective_date
GROUP BY ALL
