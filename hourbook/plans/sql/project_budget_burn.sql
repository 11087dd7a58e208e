WITH months AS (
  SELECT project_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
         coalesce(sum(task_seconds), 0) AS seconds,
         coalesce(sum(task_seconds * hourly_rate), 0) AS priced
  FROM entries LEFT JOIN assignments USING (project_id, user_id)
  WHERE task_date IS NOT NULL
  GROUP BY ALL
)
SELECT project_id, month, CAST(seconds / 3600 AS DECIMAL(20, 4)) AS hours,
       CAST(sum(seconds) OVER so_far / 3600 AS DECIMAL(20, 4)) AS cumulative_hours,
       CAST(sum(priced) OVER so_far / 3600 AS DECIMAL(24, 6)) AS cumulative_amount,
       if(total_hours > 0, sum(seconds) OVER so_far / 3600 / total_hours, NULL) AS plan_share,
       if(budget > 0, sum(priced) OVER so_far / 3600 / budget, NULL) AS budget_share
FROM months JOIN project_details USING (project_id)
WINDOW so_far AS (PARTITION BY project_id ORDER BY month)
