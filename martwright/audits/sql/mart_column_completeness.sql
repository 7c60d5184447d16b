SELECT report_name, create_month, column_name, count(*) AS mart_rows,
       count(*) FILTER (coalesce(content, '') = '') AS missing_rows, missing_rows / mart_rows AS missing_share
FROM (
    SELECT report_name, CAST(date_trunc('month', create_timestamp) AS DATE) AS create_month,
           CAST(COLUMNS(* EXCLUDE (report_name, create_timestamp)) AS VARCHAR)
    FROM rule_mart
) UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (report_name, create_month))))
GROUP BY report_name, create_month, column_name
