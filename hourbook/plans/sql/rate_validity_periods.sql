WITH rates AS (
  SELECT * FROM rate_changes
  WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND effective_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY project_id, user_id, effective_date ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM rates
  WINDOW history AS (PARTITION BY project_id, user_id ORDER BY effective_date)
  QUALIFY row_number() OVER history = 1
       OR hourly_rate IS DISTINCT FROM lag(hourly_rate) OVER history
)
SELECT project_id, user_id, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY project_id, user_id ORDER BY effective_date) - 1
         AS valid_to,
       hourly_rate
FROM starts
