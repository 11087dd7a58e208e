-- Known employees and the billable projects on which they worked in the period.
SELECT project_id, user_id, CAST(sum(task_seconds) AS BIGINT) AS weight
FROM entries JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE billable = 1 AND task_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY project_id, user_id
HAVING weight > 0
