-- Makes the pairs of entries and mapping rows that the job only counts.
SELECT project_id, e.user_id, task_date, task_seconds,
       first_name || ' ' || last_name AS employee_name, min(hourly_rate) AS hourly_rate,
       count(*) // any_value(n) AS copies, any_value(n) AS mapping_rows, count(*) AS times_counted
FROM entries e
JOIN user_details USING (user_id)
JOIN project_details USING (project_id)
JOIN (SELECT *, count(*) OVER (PARTITION BY project_id) AS n FROM project_user_mapping)
  USING (project_id)
WHERE billable = 1
GROUP BY ALL
