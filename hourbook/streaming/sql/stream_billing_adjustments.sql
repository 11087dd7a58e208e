WITH members AS (
  SELECT project_id, user_id, count(DISTINCT change_id) AS changes,
         coalesce(sum(task_seconds * copies), 0) AS seconds
  FROM change_sides JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE billable = 1
  GROUP BY ALL
)
SELECT project_id, user_id, changes, CAST(seconds / 3600 AS DECIMAL(20, 4)) AS net_hours,
       CAST(seconds * hourly_rate / 3600 AS DECIMAL(24, 6)) AS net_amount
FROM members LEFT JOIN assignments USING (project_id, user_id)
