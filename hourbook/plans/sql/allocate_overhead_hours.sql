WITH sums AS (
  SELECT project_id, user_id, CAST(date_trunc('month', task_date) AS DATE) AS month,
         if(billable = 1, sum(task_seconds), 0) AS direct,
         if(billable = 1, 0, sum(task_seconds)) AS booked
  FROM entries JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE task_date IS NOT NULL AND (billable = 1 OR billable = 0 AND utilization = 1)
  GROUP BY project_id, user_id, month, billable
  HAVING sum(task_seconds) > 0
), shared AS (
  SELECT *, if(sum(direct) OVER person > 0,
               sum(booked) OVER person * direct / sum(direct) OVER person, booked) AS overhead,
         direct * coalesce(hourly_rate, 0) AS worth
  FROM sums LEFT JOIN assignments USING (project_id, user_id)
  WINDOW person AS (PARTITION BY user_id, month)
)
SELECT project_id, month,
       CAST(sum(direct) / 3600 AS DECIMAL(20, 4)) AS direct_hours,
       sum(overhead) / 3600 AS overhead_hours,
       CAST(sum(worth) / 3600 AS DECIMAL(24, 6)) AS amount,
       sum(worth) / (sum(direct) + sum(overhead)) AS effective_rate
FROM shared
WHERE direct > 0 OR overhead > 0
GROUP BY ALL
