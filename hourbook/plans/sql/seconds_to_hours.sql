SELECT task_date, CAST(sum(task_seconds) AS BIGINT) AS task_seconds,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries
GROUP BY ALL
