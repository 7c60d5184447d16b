WITH planned AS (
    SELECT *, string_split(project_id, '-')[4] AS piece,
           (SELECT max(end_time) FROM report_control c WHERE c.report_name = s.report_name AND status = 'Done')
               AS last_done_end
    FROM report_specs s
)
SELECT report_name, CASE WHEN piece IS NULL THEN 'invalid' WHEN piece = 'dev' THEN 'dev' ELSE 'prod' END AS environment,
       last_done_end, CAST(coalesce(CAST(last_done_end AS DATE) - lookback_days, first_day) AS TIMESTAMP) AS start_dt,
       TIMESTAMP '2024-07-01' AS end_dt, last_done_end IS NULL AS is_first_run
FROM planned
