WITH published AS (
    SELECT * FROM kpi_rows WHERE entity IS NOT NULL AND create_date BETWEEN '2023-10-01' AND '2024-06-27'
), calendar AS (
    SELECT *, CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-06-27', INTERVAL 1 DAY)) AS DATE) AS create_date
    FROM (SELECT DISTINCT entity FROM published)
), daily AS (
    SELECT entity, create_date, CAST(coalesce(sum(count_of_payments), 0) AS BIGINT) AS payments
    FROM (FROM calendar UNION ALL BY NAME FROM published)
    GROUP BY ALL
), histories AS (
    SELECT d.*, h.payments AS earlier, median(h.payments) OVER (PARTITION BY d.entity, d.create_date) AS expected
    FROM daily d JOIN daily h
      ON h.entity = d.entity AND d.create_date - h.create_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE d.create_date >= '2023-11-26'
)
SELECT entity, create_date, payments, expected, greatest(median(abs(earlier - expected)), 1) AS spread,
       (payments - expected) / spread AS deviation
FROM histories
GROUP BY entity, create_date, payments, expected HAVING abs(deviation) >= 5
