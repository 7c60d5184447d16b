WITH runs AS (
    SELECT report_name, [lower(name) FOR name IN event_types] AS types, TIMESTAMP '2024-07-01' AS end_time,
           CAST(coalesce(
               (SELECT CAST(max(c.end_time) AS DATE) FROM report_control c
                WHERE c.report_name = s.report_name AND status = 'Done') - lookback_days,
               first_day) AS TIMESTAMP) AS start_time
    FROM report_specs s
), latest AS (
    SELECT report_name, office_id FROM typed_events JOIN runs ON list_contains(types, type)
    WHERE ingest_ts >= start_time AND ingest_ts < end_time AND received >= start_time AND received < end_time
    QUALIFY row_number() OVER (
        PARTITION BY report_name, lifecycle_id
        ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
), counted AS (
    SELECT *,
           (SELECT count(*) FROM rule_mart m WHERE m.report_name = r.report_name) AS rows_before,
           (SELECT count(*) FROM rule_mart m WHERE m.report_name = r.report_name AND create_timestamp >= start_time)
               AS deleted_rows,
           (SELECT count(*) FROM latest l LEFT JOIN office_channels ON lookup_key = office_id
            WHERE l.report_name = r.report_name) AS row_count
    FROM runs r
)
SELECT report_name, start_time, end_time, deleted_rows, row_count, rows_before - deleted_rows + row_count AS report_rows
FROM counted
