SELECT lifecycle_id, event_id, loss_amt AS mnly_auth_loss_amt, coalesce(loss_cnt, 0) AS mnly_auth_loss_cnt
FROM next_payments LEFT JOIN next_losses USING (lifecycle_id)
