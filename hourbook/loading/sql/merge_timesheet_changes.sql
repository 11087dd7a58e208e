SELECT project_id, user_id, task_date, task_hours, calc_allocated_hours, status
FROM (SELECT *, unnest(range(copies)) FROM merged_entries)
