WITH lines AS (
  SELECT DISTINCT upload_id, line_no,
         [nullif(nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), ''), '\N')
          FOR field IN string_split(regexp_replace(raw_line, '\r$', ''), ',')] AS f
  FROM timesheet_uploads
  WHERE line_no > 1
), typed AS (
  SELECT *,
         if(regexp_full_match(f[1], '-?[0-9]+'), TRY_CAST(f[1] AS BIGINT), NULL) AS project_id,
         if(regexp_full_match(f[2], '-?[0-9]+'), TRY_CAST(f[2] AS BIGINT), NULL) AS user_id,
         if(regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[3] >= '0001',
            TRY_CAST(f[3] AS DATE), NULL) AS task_date,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,3}(:[0-5]?[0-9]){2}(\.[0-9]{1,6})?')
               AND abs(TRY_CAST(split_part(f[4], ':', 1) AS INTEGER)) <= 838
              THEN CAST(trunc(epoch(TRY_CAST(f[4] AS INTERVAL))) AS BIGINT) END
           AS task_seconds,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,3}(:[0-5]?[0-9]){2}(\.[0-9]{1,6})?')
               AND abs(TRY_CAST(split_part(f[5], ':', 1) AS INTEGER)) <= 838
              THEN CAST(trunc(epoch(TRY_CAST(f[5] AS INTERVAL))) AS BIGINT) END
           AS allocated_seconds,
         if(regexp_full_match(f[6], '-?[0-9]+'), TRY_CAST(f[6] AS INTEGER), NULL) AS status
  FROM lines
), checked AS (
  SELECT *,
         CASE WHEN len(f) <> 6 THEN 'expected 6 fields, found ' || len(f)
              WHEN f[1] IS NOT NULL AND project_id IS NULL THEN 'invalid project_id'
              WHEN f[2] IS NOT NULL AND user_id IS NULL THEN 'invalid user_id'
              WHEN f[3] IS NOT NULL AND task_date IS NULL THEN 'invalid task_date'
              WHEN f[4] IS NOT NULL AND task_seconds IS NULL THEN 'invalid task_hours'
              WHEN f[5] IS NOT NULL AND allocated_seconds IS NULL
                THEN 'invalid calc_allocated_hours'
              WHEN f[6] IS NOT NULL AND status IS NULL THEN 'invalid status' END AS reason
  FROM typed
)
SELECT upload_id, line_no, true AS accepted, project_id, user_id, task_date, task_seconds,
       allocated_seconds, status, reason
FROM checked WHERE reason IS NULL
UNION ALL BY NAME
SELECT upload_id, line_no, false AS accepted, reason FROM checked WHERE reason IS NOT NULL
