WITH runs AS (SELECT DISTINCT * FROM report_control),
gaps AS (
    SELECT report_name, day - lag(day) OVER (PARTITION BY report_name ORDER BY day) AS gap
    FROM (SELECT DISTINCT report_name, CAST(end_time AS DATE) AS day FROM runs
          WHERE status = 'Done' AND end_time IS NOT NULL)
), names AS (SELECT report_name FROM report_specs UNION SELECT report_name FROM runs)
SELECT n.report_name, n.report_name IN (SELECT report_name FROM report_specs) AS has_spec,
       count(*) FILTER (status = 'Done') AS done_runs, count(*) FILTER (status != 'Done') AS other_runs,
       max(end_time) FILTER (status = 'Done') AS last_done_end,
       CAST(DATE '2024-07-01' - CAST(last_done_end AS DATE) AS INTEGER) AS days_behind,
       (SELECT CAST(max(gap) AS INTEGER) FROM gaps g WHERE g.report_name = n.report_name) AS longest_gap_days,
       count(*) FILTER (status = 'Done' AND row_count = 0) AS empty_runs
FROM names n LEFT JOIN runs r ON r.report_name = n.report_name
GROUP BY n.report_name
