WITH fresh AS (SELECT * FROM spring_extracts WHERE type = 'transfer_initiation' AND lifecycle_id IS NOT NULL)
SELECT report_name, lifecycle_id, create_timestamp, outcome_decision, channel_subtype, load_datetime,
       'kept' AS merge_action
FROM rule_mart
WHERE (report_name = 'Daily_KPI_Report' AND lifecycle_id IN (SELECT lifecycle_id FROM fresh)) IS NOT TRUE
UNION ALL
SELECT 'Daily_KPI_Report', lifecycle_id, received, outcome_decision,
       (SELECT channel FROM office_channels WHERE lookup_key = office_id
        ORDER BY updated_at DESC NULLS LAST, channel DESC NULLS LAST LIMIT 1),
       TIMESTAMP '2024-07-01',
       CASE WHEN lifecycle_id IN (SELECT lifecycle_id FROM kpi_rows) THEN 'updated' ELSE 'inserted' END
FROM fresh
