WITH managed AS (
  SELECT * FROM assignments
  JOIN project_details USING (project_id)
  JOIN user_details USING (user_id)
  LEFT JOIN (SELECT project_id, sum(task_seconds) AS seconds FROM entries GROUP BY ALL)
    USING (project_id)
  WHERE manager = 1
), teams AS (
  SELECT m.user_id, count(DISTINCT a.user_id) - 1 AS team_size
  FROM managed m JOIN assignments a USING (project_id)
  GROUP BY ALL
)
SELECT user_id, count(*) AS projects, team_size, CAST(sum(total_hours) AS BIGINT) AS planned_hours,
       CAST(sum(budget) AS DECIMAL(22, 2)) AS budget,
       CAST(sum(seconds) / 3600 AS DECIMAL(20, 4)) AS used_hours,
       count(*) FILTER (total_hours > 0 AND seconds > CAST(total_hours AS BIGINT) * 3600)
         AS overrun_projects
FROM managed JOIN teams USING (user_id)
GROUP BY user_id, team_size
