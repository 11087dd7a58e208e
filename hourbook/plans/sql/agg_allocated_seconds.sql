SELECT user_id, CAST(sum(allocated_seconds) AS BIGINT) AS allocated_seconds
FROM entries
WHERE status = 1 AND task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
