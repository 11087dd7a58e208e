SELECT user_id, min(task_date) AS first_date, max(task_date) AS last_date
FROM timesheet
WHERE task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
