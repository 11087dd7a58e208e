WITH used AS (
  SELECT project_id, sum(task_seconds) AS seconds,
         sum(task_seconds * hourly_rate) FILTER (u.user_id IS NOT NULL) AS priced
  FROM entries
  LEFT JOIN assignments USING (project_id, user_id)
  LEFT JOIN user_details u USING (user_id)
  GROUP BY ALL
)
SELECT translate(trim(p.sow_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         AS sow_id,
       count(*) AS projects, CAST(sum(total_hours) AS BIGINT) AS planned_hours,
       CAST(sum(budget) AS DECIMAL(22, 2)) AS budget,
       CAST(sum(seconds) / 3600 AS DECIMAL(20, 4)) AS used_hours,
       CAST(sum(priced) FILTER (billable = 1) / 3600 AS DECIMAL(24, 6)) AS billable_amount
FROM project_details p LEFT JOIN used USING (project_id)
WHERE trim(p.sow_id, ' ') <> ''
GROUP BY 1
