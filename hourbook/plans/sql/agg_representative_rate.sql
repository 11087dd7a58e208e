SELECT project_id, count(*) AS mapping_rows, min(hourly_rate) AS hourly_rate
FROM project_user_mapping
GROUP BY ALL
