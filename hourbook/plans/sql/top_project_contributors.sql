WITH contributors AS (
  SELECT project_id, user_id, first_name || ' ' || last_name AS employee_name,
         sum(task_seconds) AS seconds
  FROM entries JOIN project_details USING (project_id) JOIN user_details USING (user_id)
  WHERE billable = 1
  GROUP BY ALL
  HAVING seconds > 0
)
SELECT project_id,
       CAST(row_number() OVER (PARTITION BY project_id ORDER BY seconds DESC, user_id) AS INTEGER)
         AS place,
       user_id, employee_name, CAST(seconds / 3600 AS DECIMAL(20, 4)) AS hours,
       seconds / sum(seconds) OVER (PARTITION BY project_id) AS share
FROM contributors
QUALIFY place <= 3
