WITH chosen AS (
    SELECT *, (SELECT change_id FROM customer_profiles c WHERE c.customer_id = p.customer_id AND valid_from <= received
               ORDER BY valid_from DESC, change_id DESC LIMIT 1) AS valid_change
    FROM payments p
)
SELECT lifecycle_id, change_id, coalesce(c.portfolio, p.portfolio) AS final_portfolio,
       coalesce(c.customer_type, p.customer_type) AS customer_type,
       coalesce(c.country_code, p.country_code) AS country_code
FROM chosen p LEFT JOIN customer_profiles c ON change_id = valid_change AND NOT is_deleted
