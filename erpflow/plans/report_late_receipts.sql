SELECT row_number() OVER (ORDER BY scheduled_date ASC, id ASC)::INTEGER AS rank, id::BIGINT AS picking_id, name, origin,
       partner_id::BIGINT AS partner_id, scheduled_date, date_deadline, state
FROM stock_picking
WHERE picking_type_id IN (SELECT id FROM stock_picking_type WHERE code = 'incoming')
  AND state IN ('assigned', 'waiting', 'confirmed')
  AND (coalesce(has_deadline_issue, false)
       OR coalesce(date_deadline < TIMESTAMP '2026-12-01 00:00:00', false)
       OR coalesce(scheduled_date < TIMESTAMP '2026-12-01 00:00:00', false))
ORDER BY scheduled_date ASC, id ASC
LIMIT 10
