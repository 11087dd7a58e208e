SELECT * FROM timesheet WHERE task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
