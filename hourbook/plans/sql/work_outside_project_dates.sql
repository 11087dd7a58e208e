SELECT project_id, CASE WHEN task_date < start_date THEN 'before' ELSE 'after' END AS side,
       count(*) AS entries, count(DISTINCT user_id) AS employees,
       CAST(max(CASE WHEN task_date < start_date THEN start_date - task_date
                     ELSE task_date - end_date END) AS INTEGER) AS max_days_outside,
       CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours
FROM entries JOIN project_details USING (project_id)
WHERE task_date < start_date OR task_date > end_date
GROUP BY ALL
