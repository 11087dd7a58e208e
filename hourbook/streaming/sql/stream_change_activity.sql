WITH windowed AS (
  SELECT DISTINCT change_id, op, if(op = 'delete', old_project_id, new_project_id) AS project_id,
         time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM timesheet_changes
  WHERE op IN ('insert', 'update', 'delete')
)
SELECT project_id, window_start, count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op = 'update') AS updates, count(*) FILTER (op = 'delete') AS deletes
FROM windowed
WHERE project_id IS NOT NULL
GROUP BY ALL
