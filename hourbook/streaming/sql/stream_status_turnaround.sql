SELECT i.change_id, i.new_user_id AS user_id, i.changed_at AS inserted_at, u.change_id AS update_id,
       (epoch_us(u.changed_at) - epoch_us(i.changed_at)) // 1000000 AS wait_seconds
FROM timesheet_changes i
LEFT JOIN timesheet_changes u
       ON u.op = 'update' AND u.new_status = 1
      AND u.old_project_id IS NOT DISTINCT FROM i.new_project_id
      AND u.old_user_id IS NOT DISTINCT FROM i.new_user_id
      AND u.old_task_date IS NOT DISTINCT FROM i.new_task_date
      AND u.old_task_hours IS NOT DISTINCT FROM i.new_task_hours
      AND u.old_calc_allocated_hours IS NOT DISTINCT FROM i.new_calc_allocated_hours
      AND u.old_status IS NOT DISTINCT FROM i.new_status
      AND u.changed_at BETWEEN i.changed_at AND i.changed_at + INTERVAL 7 DAY
WHERE i.op = 'insert' AND i.new_status IS DISTINCT FROM 1
QUALIFY row_number() OVER (PARTITION BY i.change_id ORDER BY u.changed_at, u.change_id) = 1
