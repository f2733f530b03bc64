SELECT ml.product_id::BIGINT AS product_id, m.picking_id::BIGINT AS picking_id,
       ml.quantity::DOUBLE AS quantity, date_trunc('second', ml.date) AS moved_at
FROM stock_move_line ml
JOIN stock_move m ON m.id = ml.move_id
JOIN stock_picking p ON p.id = m.picking_id
JOIN stock_picking_type t ON t.id = p.picking_type_id
WHERE ml.id IS NOT NULL
  AND lower(trim(ml.state)) = 'done'
  AND lower(trim(p.state)) = 'done'
  AND lower(trim(t.code)) = 'outgoing'
  AND ml.product_id IS NOT NULL
  AND ml.date IS NOT NULL
