-- uses: _delivered_lines
WITH demand AS (
  SELECT product_id, coalesce(sum(quantity), 0) / 90 AS daily_demand
  FROM _delivered_lines
  WHERE moved_at >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY AND moved_at < TIMESTAMP '2027-01-01'
  GROUP BY product_id
), plan AS (
  SELECT product_id, daily_demand,
         (SELECT coalesce(sum(q.quantity), 0) - coalesce(sum(q.reserved_quantity), 0) FROM stock_quant q
          WHERE q.product_id = d.product_id AND (q.location_id IN (8, 18) OR q.location_id BETWEEN 30 AND 45)) AS available,
         (SELECT coalesce(sum(m.product_uom_qty), 0) FROM stock_move m
          WHERE m.product_id = d.product_id AND m.state IN ('waiting', 'confirmed', 'assigned')
            AND m.picking_type_id IN (SELECT id FROM stock_picking_type WHERE code = 'incoming')) AS incoming
  FROM demand d
)
SELECT *, greatest(daily_demand * 30 - available - incoming, 0) AS order_qty FROM plan
