-- uses: products
SELECT ml.id AS line_id, ml.product_id, ml.date AS delivered_at, ml.quantity,
       v.unit_cost, pr.list_price, ml.quantity * (pr.list_price - v.unit_cost) AS margin
FROM stock_move_line ml
JOIN stock_move m ON m.id = ml.move_id
JOIN stock_picking p ON p.id = m.picking_id AND lower(trim(p.state)) = 'done'
JOIN stock_picking_type t ON t.id = p.picking_type_id AND lower(trim(t.code)) = 'outgoing'
LEFT JOIN products pr ON pr.product_id = ml.product_id
LEFT JOIN LATERAL (
  SELECT l.unit_cost FROM stock_valuation_layer l
  WHERE l.product_id = ml.product_id AND l.quantity > 0 AND l.create_date <= ml.date
  ORDER BY l.create_date DESC, l.id DESC LIMIT 1
) v ON true
WHERE lower(trim(ml.state)) = 'done' AND ml.id IS NOT NULL AND ml.product_id IS NOT NULL AND ml.date IS NOT NULL
