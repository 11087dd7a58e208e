-- A collation key's bytes up to the first 01 are its primary weights, without case or accents.
SELECT row_number() OVER (
         ORDER BY regexp_extract(icu_sort_key(project_name, 'en'), '^((?:..)*?)01', 1) NULLS FIRST,
                  project_id, user_id) AS position,
       (position - 1) // 1000 + 1 AS page, project_id, user_id, project_name
FROM project_user_mapping JOIN project_details USING (project_id) JOIN user_details USING (user_id)
WHERE manager = 1
