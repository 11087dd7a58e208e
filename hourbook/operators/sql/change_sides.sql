-- One row for each entry that a change adds (1 copy) or removes (-1).
SELECT *,
       CASE WHEN regexp_full_match(task_hours, '-?[0-9]{1,3}(:[0-5]?[0-9]){2}(\.[0-9]{1,6})?')
             AND abs(TRY_CAST(split_part(task_hours, ':', 1) AS INTEGER)) <= 838
            THEN CAST(trunc(epoch(TRY_CAST(task_hours AS INTERVAL))) AS BIGINT) END
         AS task_seconds
FROM (
  SELECT change_id, changed_at, 1, new_project_id, new_user_id, new_task_date, new_task_hours,
         new_calc_allocated_hours, new_status
  FROM timesheet_changes WHERE op IN ('insert', 'update')
  UNION
  SELECT change_id, changed_at, -1, old_project_id, old_user_id, old_task_date, old_task_hours,
         old_calc_allocated_hours, old_status
  FROM timesheet_changes WHERE op IN ('delete', 'update')
) sides(change_id, changed_at, copies, project_id, user_id, task_date, task_hours,
        calc_allocated_hours, status)
