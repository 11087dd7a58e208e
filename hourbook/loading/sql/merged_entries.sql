-- Each distinct entry with the number of copies that the change feed leaves of it.
SELECT project_id, user_id, task_date, task_hours, calc_allocated_hours, status, task_seconds,
       CAST(sum(copies) AS BIGINT) AS copies
FROM (SELECT *, 1 AS copies FROM entries UNION ALL BY NAME SELECT * FROM change_sides)
GROUP BY ALL
HAVING sum(copies) > 0
