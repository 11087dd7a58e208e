SELECT project_id, user_id, task_date, task_seconds, count(*) AS copies,
       CAST((count(*) - 1) * task_seconds / 3600 AS DECIMAL(20, 4)) AS excess_hours
FROM entries
WHERE project_id IS NOT NULL AND user_id IS NOT NULL
  AND task_date IS NOT NULL AND task_seconds IS NOT NULL
GROUP BY project_id, user_id, task_date, task_seconds
HAVING count(*) > 1
