SELECT project_id, project_name AS Project_name, sow_id AS Sow_id, total_hours AS Total_hours,
       start_date AS Start_date, end_date AS End_date,
       project_classification AS Project_classification, budget AS Budget,
       billable AS Billable, utilization AS Utilization
FROM project_details
