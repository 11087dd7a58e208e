WITH days AS (
  SELECT user_id, task_date, CAST(sum(task_seconds) AS BIGINT) AS day_seconds
  FROM entries JOIN user_details USING (user_id)
  WHERE task_date IS NOT NULL AND task_seconds IS NOT NULL
  GROUP BY ALL
), centred AS (
  SELECT *, median(day_seconds) OVER (PARTITION BY user_id) AS median_seconds FROM days
)
SELECT *,
       (day_seconds - median_seconds) / greatest(
         median(abs(day_seconds - median_seconds)) OVER (PARTITION BY user_id), 900) AS score
FROM centred
QUALIFY abs(score) > 5
