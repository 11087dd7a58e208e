WITH RECURSIVE neighbours AS (
  SELECT DISTINCT a.project_id, b.project_id AS neighbour
  FROM work_links a JOIN work_links b USING (user_id)
), reached(origin, project_id) AS (
  SELECT project_id, project_id FROM neighbours GROUP BY 1 HAVING project_id = min(neighbour)
  UNION
  SELECT origin, neighbour FROM reached JOIN neighbours USING (project_id) WHERE neighbour > origin
), grouped AS (
  SELECT project_id, user_id, min(origin) AS group_id
  FROM work_links JOIN reached USING (project_id)
  GROUP BY ALL
), nodes AS (
  SELECT 'project' AS node_type, project_id AS node_id, group_id FROM grouped
  UNION SELECT 'user', user_id, group_id FROM grouped
)
SELECT *, count(*) FILTER (node_type = 'user') OVER own AS group_users,
       count(*) FILTER (node_type = 'project') OVER own AS group_projects
FROM nodes
WINDOW own AS (PARTITION BY group_id)
