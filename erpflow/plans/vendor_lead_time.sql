-- uses: purchase_receipts
SELECT vendor_id, count(*)::BIGINT AS orders,
       avg(epoch(last_received_at - ordered_at) / 86400.0) AS mean_lead_days,
       ceil(avg(epoch(last_received_at - ordered_at) / 86400.0))::BIGINT AS lead_days,
       avg(CASE WHEN last_received_at::DATE <= planned_at::DATE THEN 1.0 ELSE 0.0 END) AS on_time_share
FROM purchase_receipts
WHERE state IN ('purchase', 'done') AND last_received_at IS NOT NULL
GROUP BY vendor_id
