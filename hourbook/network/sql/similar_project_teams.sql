WITH members AS (
  SELECT project_id, user_id, count(*) OVER (PARTITION BY project_id) AS size
  FROM assignments JOIN project_details USING (project_id)
  WHERE billable = 1
)
SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_users,
       a.size + b.size - shared_users AS all_users, shared_users / all_users AS similarity
FROM members a JOIN members b ON a.user_id = b.user_id AND a.project_id < b.project_id
GROUP BY a.project_id, a.size, b.project_id, b.size
HAVING 5 * shared_users >= 3 * all_users
