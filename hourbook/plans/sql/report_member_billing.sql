WITH members AS (
  SELECT project_id, user_id, sum(task_seconds) AS seconds, hourly_rate AS rate
  FROM entries LEFT JOIN assignments USING (project_id, user_id)
  GROUP BY ALL
)
SELECT project_name AS Project_name, first_name || ' ' || last_name AS Employee_name,
       CAST(seconds / 3600 AS DECIMAL(20, 4)) AS Hours_logged_for_billable_utilization_for_project,
       CAST(seconds * rate / 3600 AS DECIMAL(24, 6)) AS Billing_rate_for_employee,
       CAST(sum(seconds) OVER (PARTITION BY project_id) / 3600 AS DECIMAL(20, 4))
         AS Total_hours_logged_to_project
FROM members JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE billable = 1
