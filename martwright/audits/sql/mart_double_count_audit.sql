WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lifecycle_id
        ORDER BY create_timestamp DESC NULLS LAST, transaction_amount_usd DESC NULLS LAST) AS place
    FROM kpi_rows WHERE lifecycle_id IS NOT NULL
)
SELECT lifecycle_id, count(*) AS mart_rows, min(create_timestamp) AS first_created,
       max(create_timestamp) AS last_created,
       if(first_created != last_created, 'reported_again', 'fanned_out') AS cause,
       CAST(coalesce(sum(transaction_amount_usd) FILTER (place > 1), 0) AS DECIMAL(28, 2)) AS excess_usd
FROM numbered
GROUP BY lifecycle_id HAVING count(*) > 1
