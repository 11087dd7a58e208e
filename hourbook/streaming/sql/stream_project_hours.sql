SELECT project_id, count(*) AS entries, CAST(sum(task_seconds) / 3600 AS DECIMAL(20, 4)) AS hours,
       max(task_date) AS last_date,
       if(total_hours > 0, sum(task_seconds) / 3600 / total_hours, NULL) AS plan_share
FROM entries JOIN project_details USING (project_id)
GROUP BY project_id, total_hours
