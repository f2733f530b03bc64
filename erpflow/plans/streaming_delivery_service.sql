WITH lines AS (
  SELECT move_id, sum(quantity) AS delivered
  FROM (SELECT DISTINCT * FROM stock_move_line) WHERE lower(trim(state)) = 'done' GROUP BY move_id
), sums AS (
  SELECT m.picking_id, sum(m.product_uom_qty) AS demanded, sum(l.delivered) AS delivered
  FROM stock_move m LEFT JOIN lines l ON l.move_id = m.id
  WHERE m.state <> 'cancel' GROUP BY m.picking_id
)
SELECT p.id AS picking_id, p.partner_id, coalesce(p.date_deadline, p.scheduled_date) AS promised_at, p.date_done AS done_at,
       coalesce(s.demanded, 0) AS demanded_qty, coalesce(s.delivered, 0) AS delivered_qty,
       p.date_done::DATE <= coalesce(p.date_deadline, p.scheduled_date)::DATE AS on_time,
       coalesce(s.delivered, 0) >= coalesce(s.demanded, 0) - 0.000001 AS in_full
FROM stock_picking p
JOIN stock_picking_type t ON t.id = p.picking_type_id AND lower(trim(t.code)) = 'outgoing'
LEFT JOIN sums s ON s.picking_id = p.id
WHERE lower(trim(p.state)) = 'done'
