WITH months AS (
  SELECT user_id, make_date(2024, unnest(range(1, 13)), 1) AS month
  FROM user_details WHERE active = 1
), worked AS (
  SELECT user_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
         sum(task_seconds) FILTER (billable = 1) AS billed,
         sum(task_seconds) FILTER (billable = 0 AND utilization = 1) AS unbilled
  FROM entries JOIN project_details USING (project_id)
  GROUP BY ALL
), shares AS (
  SELECT *, coalesce(billed, 0) + coalesce(unbilled, 0) AS counted,
         if(counted > 0, coalesce(billed, 0) / counted, NULL) AS billable_share
  FROM months LEFT JOIN worked USING (user_id, month)
)
SELECT user_id, month, CAST(billed / 3600 AS DECIMAL(20, 4)) AS billable_hours,
       CAST(unbilled / 3600 AS DECIMAL(20, 4)) AS non_billable_hours, billable_share,
       lag(billable_share) OVER (PARTITION BY user_id ORDER BY month) AS previous_share,
       CASE WHEN billable_share IS NOT NULL
            THEN rank() OVER (PARTITION BY month ORDER BY billable_share DESC NULLS LAST) END
         AS share_rank
FROM shares
