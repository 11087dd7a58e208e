WITH totals AS (
  SELECT user_id,
         CAST(sum(task_seconds) FILTER (billable = 1) / 3600 AS DECIMAL(20, 4)) AS billable_hours,
         CAST(sum(task_seconds) FILTER (billable = 0 AND utilization = 1) / 3600 AS DECIMAL(20, 4))
           AS non_billable_hours,
         min(task_date) AS first_date, max(task_date) AS last_date,
         CAST(sum(allocated_seconds) FILTER (status = 1) AS BIGINT) AS allocated_seconds
  FROM entries LEFT JOIN project_details USING (project_id)
  WHERE task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY ALL
)
SELECT first_name || ' ' || last_name AS Employee_Name,
       coalesce(CAST(billable_hours AS VARCHAR), '') AS Hours_logged_to_Billable_utilization,
       coalesce(CAST(non_billable_hours AS VARCHAR), '')
         AS Hours_logged_to_Non_Billable_utilization,
       coalesce(CAST(first_date AS VARCHAR), '') AS Date_Range_From,
       coalesce(CAST(last_date AS VARCHAR), '') AS Date_Range_To,
       coalesce(CAST(allocated_seconds AS VARCHAR), '') AS Calc_Allocated_Hours
FROM user_details LEFT JOIN totals USING (user_id)
WHERE active = 1
