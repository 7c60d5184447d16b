WITH runs AS (
    SELECT 1 AS run, start_time FROM next_window
    UNION ALL
    SELECT 2, greatest(start_time, end_time - INTERVAL 120 DAY) FROM next_window
), latest AS (
    SELECT * FROM initiations JOIN runs ON ingest_ts >= start_time AND received >= start_time
    WHERE ingest_ts < '2024-07-01' AND received < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY run, lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
), ever_written AS (
    SELECT 0 AS run, report_name, create_timestamp FROM rule_mart
    UNION ALL
    SELECT run, 'Daily_KPI_Report', received FROM latest LEFT JOIN office_channels ON lookup_key = office_id
), visible AS (
    SELECT stage, completed, report_name, CAST(create_timestamp AS DATE) AS create_date, count(*) AS mart_rows
    FROM (VALUES ('stopped', 0), ('restarted', 1), ('repeated', 2)) AS stages (stage, completed)
    JOIN ever_written m ON m.run <= completed
    WHERE NOT EXISTS (
        FROM runs later
        WHERE later.run > m.run AND later.run <= completed
          AND m.report_name = 'Daily_KPI_Report' AND m.create_timestamp >= later.start_time)
    GROUP BY ALL
)
SELECT stage, report_name, create_date, mart_rows,
       (SELECT count(*) FROM report_control c WHERE c.report_name = v.report_name AND status = 'Done')
           + CASE WHEN report_name = 'Daily_KPI_Report' THEN completed ELSE 0 END AS done_runs
FROM visible v
