-- uses: _delivered_lines
SELECT row_number() OVER (ORDER BY quantity DESC, product_id ASC)::INTEGER AS rank, product_id, lines, quantity, pickings
FROM (
  SELECT product_id, count(*)::BIGINT AS lines, coalesce(sum(quantity), 0.0)::DOUBLE AS quantity,
         count(DISTINCT picking_id)::BIGINT AS pickings
  FROM _delivered_lines GROUP BY product_id
)
ORDER BY quantity DESC, product_id ASC
LIMIT 10
