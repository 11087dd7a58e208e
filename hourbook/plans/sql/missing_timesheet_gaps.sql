WITH working_days AS (
  SELECT CAST(day AS DATE) AS task_date, row_number() OVER (ORDER BY day) AS day_no
  FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
  WHERE isodow(day) <= 5
), missing AS (
  SELECT user_id, task_date,
         day_no - row_number() OVER (PARTITION BY user_id ORDER BY day_no) AS run
  FROM working_days JOIN user_details ON active = 1 ANTI JOIN timesheet USING (user_id, task_date)
)
SELECT user_id, min(task_date) AS gap_start, max(task_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days
FROM missing
GROUP BY user_id, run
