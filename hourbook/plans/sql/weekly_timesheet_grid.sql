SELECT user_id, CAST(date_trunc('week', task_date) AS DATE) AS week_start,
       CAST(sum(task_seconds) FILTER (weekday = 1) / 3600 AS DECIMAL(20, 4)) AS mon_hours,
       CAST(sum(task_seconds) FILTER (weekday = 2) / 3600 AS DECIMAL(20, 4)) AS tue_hours,
       CAST(sum(task_seconds) FILTER (weekday = 3) / 3600 AS DECIMAL(20, 4)) AS wed_hours,
       CAST(sum(task_seconds) FILTER (weekday = 4) / 3600 AS DECIMAL(20, 4)) AS thu_hours,
       CAST(sum(task_seconds) FILTER (weekday = 5) / 3600 AS DECIMAL(20, 4)) AS fri_hours,
       CAST(sum(task_seconds) FILTER (weekday = 6) / 3600 AS DECIMAL(20, 4)) AS sat_hours,
       CAST(sum(task_seconds) FILTER (weekday = 7) / 3600 AS DECIMAL(20, 4)) AS sun_hours,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS week_hours,
       CAST(greatest(sum(task_seconds) - 144000, 0) / 3600 AS DECIMAL(20, 4)) AS overtime_hours
FROM (SELECT *, isodow(task_date) AS weekday FROM entries) JOIN user_details USING (user_id)
WHERE task_date IS NOT NULL
GROUP BY ALL
