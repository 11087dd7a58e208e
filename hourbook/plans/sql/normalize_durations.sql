SELECT *,
       (task_hours IS NOT NULL AND task_seconds IS NULL)
         OR (calc_allocated_hours IS NOT NULL AND allocated_seconds IS NULL) AS malformed
FROM entries
