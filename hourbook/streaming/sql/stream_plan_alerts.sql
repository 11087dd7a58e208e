WITH openings AS (
  SELECT project_id, CAST(total_hours AS BIGINT) AS planned,
         coalesce(sum(task_seconds), 0) AS opening
  FROM project_details LEFT JOIN entries USING (project_id)
  WHERE total_hours > 0
  GROUP BY ALL
), steps AS (
  SELECT project_id, change_id, changed_at,
         sum(coalesce(sum(task_seconds * copies), 0))
           OVER (PARTITION BY project_id ORDER BY changed_at, change_id) AS so_far
  FROM change_sides
  GROUP BY project_id, change_id, changed_at
)
SELECT project_id, "percent", change_id, changed_at,
       CAST(opening + so_far AS BIGINT) AS used_seconds
FROM (SELECT *, unnest([50, 80, 100]) AS "percent" FROM openings) JOIN steps USING (project_id)
WHERE opening < planned * 36 * "percent" AND opening + so_far >= planned * 36 * "percent"
QUALIFY row_number() OVER (PARTITION BY project_id, "percent" ORDER BY changed_at, change_id) = 1
