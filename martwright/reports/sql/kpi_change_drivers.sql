WITH
listed AS (
    SELECT create_month, count_of_payments, lower(outcome_decision) IN ('review', 'decline') AS is_held,
           unnest(['entity', 'final_portfolio', 'channel_subtype', 'payment_source', 'customer_type',
                   'new_beneficiary_flag']) AS dimension,
           unnest([entity, final_portfolio, channel_subtype, payment_source, customer_type, new_beneficiary_flag])
               AS dimension_value
    FROM kpi_rows WHERE create_month IS NOT NULL AND count_of_payments > 0
),
segments AS (
    SELECT create_month, dimension, dimension_value, CAST(sum(count_of_payments) AS BIGINT) AS paid,
           paid / sum(paid) OVER (PARTITION BY create_month, dimension) AS share,
           coalesce(sum(count_of_payments) FILTER (is_held), 0) / paid AS rate
    FROM listed GROUP BY create_month, dimension, dimension_value
),
earlier AS (SELECT * REPLACE (CAST(create_month + INTERVAL 1 MONTH AS DATE) AS create_month) FROM segments),
compared AS (
    SELECT coalesce(l.create_month, e.create_month) AS create_month, coalesce(l.dimension, e.dimension) AS dimension,
           coalesce(l.dimension_value, e.dimension_value) AS dimension_value,
           coalesce(l.paid, 0) AS payments, coalesce(e.paid, 0) AS previous_payments,
           (coalesce(l.share, 0) - coalesce(e.share, 0)) * coalesce((l.rate + e.rate) / 2, l.rate, e.rate) AS mix_effect,
           coalesce((l.rate - e.rate) * (l.share + e.share) / 2, 0) AS rate_effect
    FROM segments l FULL JOIN earlier e
      ON l.create_month = e.create_month AND l.dimension = e.dimension
     AND l.dimension_value IS NOT DISTINCT FROM e.dimension_value
)
SELECT * FROM compared
WHERE create_month IN (SELECT create_month FROM segments) AND create_month IN (SELECT create_month FROM earlier)
