WITH billed AS (
  SELECT e.project_id, coalesce(sum(task_seconds), 0) AS seconds,
         (SELECT count(*) FROM project_user_mapping m WHERE m.project_id = e.project_id) AS n
  FROM entries e JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE billable = 1
  GROUP BY e.project_id
)
SELECT project_id, n AS mapping_rows, CAST(seconds / 3600 AS DECIMAL(20, 4)) AS true_hours,
       CAST(n * seconds / 3600 AS DECIMAL(20, 4)) AS reported_hours,
       CAST((n - 1) * seconds / 3600 AS DECIMAL(20, 4)) AS excess_hours,
       CASE n WHEN 0 THEN 'dropped' WHEN 1 THEN 'correct' ELSE 'multiplied' END AS finding
FROM billed
