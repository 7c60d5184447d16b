SELECT CAST(date_trunc('month', authorised_at) AS DATE) AS auth_month, entity, channel_type, reason_code,
       count(*) AS auth_count, count(DISTINCT lifecycle_id) AS lifecycle_count, count(loss_usd) AS loss_cnt,
       CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS net_loss_usd,
       CAST(coalesce(-sum(loss_usd) FILTER (loss_usd < 0), 0) AS DECIMAL(28, 2)) AS recovered_usd
FROM manual_auths LEFT JOIN payments USING (lifecycle_id)
GROUP BY ALL
