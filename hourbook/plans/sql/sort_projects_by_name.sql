-- A collation key's bytes up to the first 01 are its primary weights, without case or accents.
SELECT project_id, project_name
FROM project_details
ORDER BY regexp_extract(icu_sort_key(project_name, 'en'), '^((?:..)*?)01', 1) NULLS FIRST,
         project_id
