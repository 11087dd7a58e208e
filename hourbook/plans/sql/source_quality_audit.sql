WITH entry AS (
  SELECT e.*, p.project_id AS known_project, u.user_id AS known_user
  FROM entries e
  LEFT JOIN project_details p USING (project_id)
  LEFT JOIN user_details u USING (user_id)
), mapped AS (
  SELECT m.*, p.project_id AS known_project, u.user_id AS known_user,
         count(*) OVER (PARTITION BY m.project_id, m.user_id) AS copies
  FROM project_user_mapping m
  LEFT JOIN project_details p USING (project_id)
  LEFT JOIN user_details u USING (user_id)
)
SELECT 'entry_unknown_project' AS rule, count(*) AS checked,
       count(*) FILTER (known_project IS NULL) AS failed FROM entry
UNION ALL SELECT 'entry_unknown_user', count(*), count(*) FILTER (known_user IS NULL) FROM entry
UNION ALL SELECT 'entry_no_date', count(*), count(*) FILTER (task_date IS NULL) FROM entry
UNION ALL SELECT 'entry_no_duration', count(*), count(*) FILTER (task_hours IS NULL) FROM entry
UNION ALL SELECT 'entry_bad_duration', count(*), count(*) FILTER (
  (task_hours IS NOT NULL AND task_seconds IS NULL)
  OR (calc_allocated_hours IS NOT NULL AND allocated_seconds IS NULL)) FROM entry
UNION ALL SELECT 'entry_negative', count(*), count(*) FILTER (task_seconds < 0) FROM entry
UNION ALL SELECT 'mapping_unknown_project', count(*), count(*) FILTER (
  known_project IS NULL) FROM mapped
UNION ALL SELECT 'mapping_unknown_user', count(*), count(*) FILTER (known_user IS NULL) FROM mapped
UNION ALL SELECT 'mapping_repeated_pair', count(*), count(*) FILTER (
  copies > 1 AND project_id IS NOT NULL AND user_id IS NOT NULL) FROM mapped
UNION ALL SELECT 'mapping_no_rate', count(*), count(*) FILTER (hourly_rate IS NULL) FROM mapped
UNION ALL SELECT 'project_no_manager', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM mapped m
  WHERE m.project_id = p.project_id AND manager = 1 AND known_user IS NOT NULL))
  FROM project_details p
UNION ALL SELECT 'project_bad_flag', count(*), count(*) FILTER (
  (billable IN (0, 1) AND utilization IN (0, 1)) IS NOT TRUE) FROM project_details
UNION ALL SELECT 'project_dates_reversed', count(*), count(*) FILTER (
  end_date < start_date) FROM project_details
UNION ALL SELECT 'user_no_name', count(*), count(*) FILTER (
  first_name IS NULL OR last_name IS NULL) FROM user_details
UNION ALL SELECT 'user_bad_flag', count(*), count(*) FILTER (
  (active IN (0, 1)) IS NOT TRUE) FROM user_details
