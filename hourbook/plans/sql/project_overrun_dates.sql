WITH booked AS (
  SELECT *, sum(task_seconds) OVER (PARTITION BY project_id ORDER BY task_date) AS used_by_then
  FROM entries WHERE task_date <= DATE '2024-12-31'
), totals AS (
  SELECT project_id, CAST(total_hours AS BIGINT) * 3600 AS planned,
         coalesce(sum(task_seconds), 0) AS used,
         coalesce(sum(task_seconds) FILTER (task_date > DATE '2024-12-31' - 28), 0) AS recent,
         min(task_date) FILTER (used_by_then > CAST(total_hours AS BIGINT) * 3600) AS overrun_date
  FROM project_details LEFT JOIN booked USING (project_id)
  WHERE total_hours > 0
  GROUP BY project_id, total_hours
)
SELECT project_id, CAST(used / 3600 AS DECIMAL(20, 4)) AS used_hours,
       CAST(recent / 3600 AS DECIMAL(20, 4)) AS recent_hours, overrun_date,
       CAST(CASE WHEN planned <= used THEN 0
                 WHEN recent > 0 THEN ceil((planned - used) * 28 / recent) END AS BIGINT)
         AS days_left
FROM totals
