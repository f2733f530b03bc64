-- uses: products, stock_on_hand, valuation_layers, monthly_stock_value, monthly_movement, move_lines, moves
WITH children AS (
  SELECT 'stock_on_hand' AS "table", product_id FROM stock_on_hand
  UNION ALL SELECT 'valuation_layers', product_id FROM valuation_layers
  UNION ALL SELECT 'monthly_stock_value', product_id FROM monthly_stock_value
  UNION ALL SELECT 'monthly_movement', product_id FROM monthly_movement
  UNION ALL SELECT 'move_lines', product_id FROM move_lines
  UNION ALL SELECT 'moves', product_id FROM moves
)
SELECT "table", product_id, count(*)::BIGINT AS rows
FROM children
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY "table", product_id
