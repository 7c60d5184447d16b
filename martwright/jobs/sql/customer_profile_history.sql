WITH states AS (
    SELECT *, if(is_deleted, 'deleted', to_json([customer_type, portfolio, country_code])::VARCHAR) AS state
    FROM customer_profiles
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT customer_id, valid_from, valid_to, customer_type, portfolio, country_code, valid_to IS NULL AS is_current
FROM periods WHERE NOT is_deleted
