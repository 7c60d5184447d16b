WITH offices AS (
    SELECT office_id, payments, count(lookup_key) AS lookup_rows, count(DISTINCT channel) AS channels
    FROM (SELECT office_id, count(*) AS payments FROM payments GROUP BY office_id)
    LEFT JOIN office_channels ON lookup_key = office_id
    GROUP BY ALL
)
SELECT office_id,
       CASE WHEN lookup_rows = 0 THEN 'unmatched' WHEN channels > 1 THEN 'conflicting' ELSE 'repeated' END AS finding,
       payments, lookup_rows, channels, if(lookup_rows = 0, 0, payments * (lookup_rows - 1)) AS extra_rows
FROM offices WHERE lookup_rows != 1
