WITH inserted AS (
  SELECT DISTINCT change_id, new_user_id AS user_id,
         CAST(CAST(changed_at AS DATE) - new_task_date AS INTEGER) AS delay
  FROM timesheet_changes
  WHERE op = 'insert' AND new_user_id IS NOT NULL AND new_task_date IS NOT NULL
)
SELECT user_id, count(*) AS inserts, count(*) FILTER (delay > 7) AS late_inserts,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_days,
       max(delay) AS max_days
FROM inserted
GROUP BY user_id
