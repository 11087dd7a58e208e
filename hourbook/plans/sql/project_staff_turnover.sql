WITH worked AS (
  SELECT DISTINCT project_id, user_id, CAST(date_trunc('month', task_date) AS DATE) AS month
  FROM timesheet JOIN project_details USING (project_id)
  WHERE user_id IS NOT NULL AND task_date IS NOT NULL
), present AS (
  SELECT *, month = min(month) OVER (PARTITION BY project_id, user_id) AS is_first FROM worked
), carried AS (
  SELECT project_id, user_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, true AS was_there
  FROM worked
)
SELECT project_id, month, count(is_first) AS headcount, count(*) FILTER (is_first) AS joined,
       count(*) FILTER (NOT is_first AND was_there IS NULL) AS returned,
       count(*) FILTER (is_first IS NULL) AS departed
FROM present FULL JOIN carried USING (project_id, user_id, month)
WHERE year(month) = 2024
GROUP BY ALL
