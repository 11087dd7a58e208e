SELECT project_id, project_name, user_id, first_name || ' ' || last_name AS manager_name
FROM project_user_mapping JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE manager = 1
