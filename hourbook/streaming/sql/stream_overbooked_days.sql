SELECT user_id, task_date, count(*) AS entries,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries
WHERE user_id IS NOT NULL AND task_date IS NOT NULL AND task_seconds IS NOT NULL
GROUP BY user_id, task_date
HAVING sum(task_seconds) > 86400
