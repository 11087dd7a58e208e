SELECT * FROM project_details WHERE billable = 0 AND utilization = 1
