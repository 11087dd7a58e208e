WITH rates AS (
  SELECT * FROM rate_changes
  WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND effective_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY project_id, user_id, effective_date ORDER BY change_id DESC) = 1
), signed AS (
  SELECT project_id, user_id, task_date, task_seconds * copies AS seconds
  FROM merged_entries WHERE task_date < DATE '2025-02-01'
  UNION ALL
  SELECT project_id, user_id, task_date, -task_seconds
  FROM entries WHERE task_date < DATE '2025-01-01'
), priced AS (
  SELECT s.project_id, task_date >= DATE '2025-01-01' AS own, seconds, hourly_rate,
         coalesce(seconds * hourly_rate, 0) AS worth
  FROM (SELECT signed.* FROM signed
        JOIN project_details USING (project_id) JOIN user_details USING (user_id)
        WHERE billable = 1 AND seconds IS NOT NULL) s
  ASOF LEFT JOIN rates r
    ON s.project_id = r.project_id AND s.user_id = r.user_id AND s.task_date >= r.effective_date
)
SELECT project_id,
       CAST(sum(if(own, seconds, 0)) / 3600 AS DECIMAL(20, 4)) AS hours,
       CAST(sum(if(own AND hourly_rate IS NULL, seconds, 0)) / 3600 AS DECIMAL(20, 4))
         AS unpriced_hours,
       CAST(sum(if(own, worth, 0)) / 3600 AS DECIMAL(24, 6)) AS amount,
       CAST(sum(if(own, 0, worth)) / 3600 AS DECIMAL(24, 6)) AS correction,
       CAST(sum(worth) / 3600 AS DECIMAL(24, 6)) AS amount_due
FROM priced
GROUP BY project_id
HAVING bool_or(own) OR sum(if(own, 0, worth)) <> 0
