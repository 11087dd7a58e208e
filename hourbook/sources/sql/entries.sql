-- The timesheet with both durations in seconds; null where the text is malformed.
SELECT *,
       CASE WHEN regexp_full_match(task_hours, '-?[0-9]{1,3}(:[0-5]?[0-9]){2}(\.[0-9]{1,6})?')
             AND abs(TRY_CAST(split_part(task_hours, ':', 1) AS INTEGER)) <= 838
            THEN CAST(trunc(epoch(TRY_CAST(task_hours AS INTERVAL))) AS BIGINT) END
         AS task_seconds,
       CASE WHEN regexp_full_match(calc_allocated_hours,
                                   '-?[0-9]{1,3}(:[0-5]?[0-9]){2}(\.[0-9]{1,6})?')
             AND abs(TRY_CAST(split_part(calc_allocated_hours, ':', 1) AS INTEGER)) <= 838
            THEN CAST(trunc(epoch(TRY_CAST(calc_allocated_hours AS INTERVAL))) AS BIGINT) END
         AS allocated_seconds
FROM timesheet
