WITH used AS (
  SELECT project_id, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
  FROM entries GROUP BY ALL
)
SELECT project_name AS Project_name, coalesce(sow_id, '') AS Sow_id,
       coalesce(CAST(total_hours AS VARCHAR), '') AS Total_hours,
       first_name || ' ' || last_name AS Manager,
       start_date AS Start_date, end_date AS End_date,
       coalesce(project_classification, '') AS Project_classification,
       budget AS Budget, billable AS Billable, utilization AS Utilization,
       coalesce(CAST(hours AS VARCHAR), '') AS utilizedHours
FROM project_user_mapping m
JOIN project_details USING (project_id)
JOIN user_details USING (user_id)
LEFT JOIN used USING (project_id)
WHERE m.manager = 1
