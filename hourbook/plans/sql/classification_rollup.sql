WITH labelled AS (
  SELECT *, unnest([strftime(task_date, '%Y-%m'), strftime(task_date, '%Y'), 'all']) AS period,
         translate(trim(coalesce(project_classification, ''), ' '),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM entries JOIN project_details USING (project_id)
  WHERE task_date IS NOT NULL
)
SELECT if(grouping(kind) = 0, 'classification', 'company') AS scope,
       coalesce(kind, '') AS classification, period,
       count(DISTINCT project_id) AS projects, count(DISTINCT user_id) AS employees,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours,
       CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours
FROM labelled
GROUP BY GROUPING SETS ((kind, period), (period))
