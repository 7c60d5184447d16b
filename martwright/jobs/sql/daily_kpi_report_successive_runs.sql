WITH runs AS (
    SELECT day AS end_time,
           greatest((SELECT start_time FROM next_window), lag(day) OVER (ORDER BY day) - INTERVAL 120 DAY) AS start_time
    FROM (VALUES (TIMESTAMP '2024-07-01'), (TIMESTAMP '2024-07-02'), (TIMESTAMP '2024-07-04')) AS days (day)
), latest AS (
    SELECT * FROM initiations JOIN runs
      ON ingest_ts >= start_time AND ingest_ts < end_time AND received >= start_time AND received < end_time
    QUALIFY row_number() OVER (
        PARTITION BY end_time, lifecycle_id
        ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
), ever_written AS (
    SELECT TIMESTAMP '2024-06-30' AS written, create_timestamp FROM kpi_rows
    UNION ALL
    SELECT end_time, received FROM latest LEFT JOIN office_channels ON lookup_key = office_id
), lifetimes AS (
    SELECT written,
           (SELECT min(end_time) FROM runs WHERE end_time > written AND start_time <= create_timestamp) AS deleted
    FROM ever_written
)
SELECT 'Daily_KPI_Report_Proc' AS proc_name, 'Daily_KPI_Report' AS report_name, 'Rule_Mart' AS target_table,
       'Daily' AS frequency, start_time, end_time, 'Done' AS status,
       end_time + INTERVAL '6 hours 5 minutes' AS last_update_ts, 'scheduled run' AS comments,
       (SELECT count(*) FROM lifetimes WHERE written = end_time) AS row_count,
       (SELECT count(*) FROM lifetimes WHERE written <= end_time AND (deleted IS NULL OR deleted > end_time))
           AS report_rows
FROM runs
