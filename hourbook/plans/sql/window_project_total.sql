WITH members AS (
  SELECT project_id, user_id, sum(task_seconds) AS seconds
  FROM entries JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE billable = 1
  GROUP BY ALL
)
SELECT project_id, user_id, CAST(seconds / 3600 AS DECIMAL(20, 4)) AS hours,
       CAST(sum(seconds) OVER (PARTITION BY project_id) / 3600 AS DECIMAL(20, 4)) AS project_hours
FROM members
