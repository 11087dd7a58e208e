-- One row per assigned project and user.
SELECT project_id, user_id,
       max(CASE WHEN manager = 1 THEN 1 ELSE 0 END) AS manager, min(hourly_rate) AS hourly_rate
FROM project_user_mapping
WHERE project_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
