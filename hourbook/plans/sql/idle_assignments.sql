SELECT project_id, user_id, manager = 1 AS is_manager,
       max(task_date) FILTER (task_date < DATE '2024-01-01') AS last_entry_date
FROM assignments
JOIN project_details USING (project_id)
JOIN user_details USING (user_id)
LEFT JOIN timesheet USING (project_id, user_id)
WHERE active = 1
  AND (start_date IS NULL OR start_date <= DATE '2024-03-31')
  AND (end_date IS NULL OR end_date >= DATE '2024-01-01')
GROUP BY project_id, user_id, manager
HAVING count(*) FILTER (task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') = 0
