WITH months AS (
  SELECT project_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
         coalesce(sum(task_seconds) FILTER (copies = 0), 0) AS reported,
         coalesce(sum(task_seconds) FILTER (copies = 1), 0) AS added,
         coalesce(sum(task_seconds) FILTER (copies = -1), 0) AS removed
  FROM (SELECT project_id, task_date, task_seconds, copies FROM change_sides
        UNION ALL SELECT project_id, task_date, task_seconds, 0 FROM entries)
  WHERE project_id IS NOT NULL AND task_date <= DATE '2024-12-31'
  GROUP BY ALL
)
SELECT project_id, month, CAST(reported / 3600 AS DECIMAL(20, 4)) AS reported_hours,
       CAST(added / 3600 AS DECIMAL(20, 4)) AS added_hours,
       CAST(removed / 3600 AS DECIMAL(20, 4)) AS removed_hours,
       CAST((reported + added - removed) / 3600 AS DECIMAL(20, 4)) AS restated_hours
FROM months
WHERE added <> removed
