SELECT coalesce(strftime(task_date, '%Y-%m'), 'undated') AS month, count(*) AS entries,
       count(DISTINCT user_id) AS employees, CAST(sum(task_seconds) AS BIGINT) AS task_seconds,
       CAST(sum(allocated_seconds) AS BIGINT) AS allocated_seconds
FROM entries
GROUP BY ALL
