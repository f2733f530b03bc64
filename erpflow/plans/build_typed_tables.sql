-- uses: sales_orders, purchase_orders, purchase_receipts, stock_on_hand, products, moves, move_lines, pickings, picking_types, valuation_layers, sales_targets, purchase_budgets, monthly_movement, monthly_stock_value
SELECT 'sales_orders' AS "table", count(*)::BIGINT AS rows FROM sales_orders
UNION ALL
SELECT 'purchase_orders' AS "table", count(*)::BIGINT AS rows FROM purchase_orders
UNION ALL
SELECT 'purchase_receipts' AS "table", count(*)::BIGINT AS rows FROM purchase_receipts
UNION ALL
SELECT 'stock_on_hand' AS "table", count(*)::BIGINT AS rows FROM stock_on_hand
UNION ALL
SELECT 'products' AS "table", count(*)::BIGINT AS rows FROM products
UNION ALL
SELECT 'moves' AS "table", count(*)::BIGINT AS rows FROM moves
UNION ALL
SELECT 'move_lines' AS "table", count(*)::BIGINT AS rows FROM move_lines
UNION ALL
SELECT 'pickings' AS "table", count(*)::BIGINT AS rows FROM pickings
UNION ALL
SELECT 'picking_types' AS "table", count(*)::BIGINT AS rows FROM picking_types
UNION ALL
SELECT 'valuation_layers' AS "table", count(*)::BIGINT AS rows FROM valuation_layers
UNION ALL
SELECT 'sales_targets' AS "table", count(*)::BIGINT AS rows FROM sales_targets
UNION ALL
SELECT 'purchase_budgets' AS "table", count(*)::BIGINT AS rows FROM purchase_budgets
UNION ALL
SELECT 'monthly_movement' AS "table", count(*)::BIGINT AS rows FROM monthly_movement
UNION ALL
SELECT 'monthly_stock_value' AS "table", count(*)::BIGINT AS rows FROM monthly_stock_value
