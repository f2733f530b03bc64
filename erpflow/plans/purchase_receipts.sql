WITH receipts AS (
  SELECT origin,
         min(date_trunc('second', scheduled_date)) AS first_scheduled_at,
         max(date_trunc('second', date_done)) AS last_received_at,
         count(*) AS receipt_count
  FROM stock_picking
  WHERE origin IS NOT NULL AND origin <> ''
  GROUP BY origin
)
SELECT po.id::BIGINT AS order_id, nullif(po.name, '') AS order_name, po.partner_id::BIGINT AS vendor_id,
       nullif(po.state, '') AS state,
       date_trunc('second', po.date_order) AS ordered_at, date_trunc('second', po.date_planned) AS planned_at,
       r.first_scheduled_at, r.last_received_at, coalesce(r.receipt_count, 0)::BIGINT AS receipt_count
FROM purchase_order po
LEFT JOIN receipts r ON r.origin = nullif(po.name, '')
WHERE po.id IS NOT NULL AND po.date_order IS NOT NULL AND po.date_planned IS NOT NULL
