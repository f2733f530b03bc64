SELECT row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_id ASC)::INTEGER AS rank, product_id, quantity, moves, receipts
FROM (
  SELECT m.product_id::BIGINT AS product_id, sum(m.quantity)::DOUBLE AS quantity, count(*)::BIGINT AS moves,
         count(DISTINCT m.picking_id)::BIGINT AS receipts
  FROM stock_move m
  WHERE m.state = 'done' AND m.picking_type_id IN (SELECT id FROM stock_picking_type WHERE code = 'incoming')
  GROUP BY m.product_id
)
ORDER BY quantity DESC NULLS LAST, product_id ASC
LIMIT 10
