SELECT stage, report_name, channel_subtype, count(*) AS mart_rows, max(load_datetime) AS last_load,
       greatest((SELECT max(end_time) FROM report_control c WHERE c.report_name = m.report_name AND status = 'Done'),
                CASE WHEN stage = 'after' AND report_name = 'Daily_KPI_Report' THEN TIMESTAMP '2024-07-01' END)
           AS last_done_end
FROM (SELECT 'before' AS stage, * FROM rule_mart UNION ALL SELECT 'after', * FROM next_mart) m
GROUP BY stage, report_name, channel_subtype
