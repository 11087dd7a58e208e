WITH winners AS (
  SELECT * FROM rate_changes
  WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND effective_date <= DATE '2025-01-31'
  QUALIFY row_number() OVER (
    PARTITION BY project_id, user_id ORDER BY effective_date DESC, change_id DESC) = 1
)
SELECT project_id, user_id, coalesce(a.manager, 0) AS manager,
       if(change_id IS NULL, a.hourly_rate, w.hourly_rate) AS hourly_rate,
       CASE WHEN a.manager IS NULL THEN 'inserted'
            WHEN change_id IS NULL OR w.hourly_rate IS NOT DISTINCT FROM a.hourly_rate
              THEN 'unchanged'
            ELSE 'updated' END AS action
FROM assignments a FULL JOIN winners w USING (project_id, user_id)
