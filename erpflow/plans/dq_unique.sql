-- uses: products, stock_on_hand, sales_orders, purchase_orders, purchase_receipts, sales_targets, purchase_budgets, valuation_layers, monthly_stock_value, monthly_movement, move_lines, moves, pickings, picking_types
SELECT 'products' AS "table", 'product_id' AS "column", CAST(product_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stock_on_hand' AS "table", 'quant_id' AS "column", CAST(quant_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM stock_on_hand WHERE quant_id IS NOT NULL GROUP BY quant_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS "table", 'order_id' AS "column", CAST(order_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_orders' AS "table", 'order_id' AS "column", CAST(order_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_receipts' AS "table", 'order_id' AS "column", CAST(order_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM purchase_receipts WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_targets' AS "table", 'month' AS "column", CAST(month AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM sales_targets WHERE month IS NOT NULL GROUP BY month HAVING count(*) > 1
UNION ALL
SELECT 'purchase_budgets' AS "table", 'month' AS "column", CAST(month AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM purchase_budgets WHERE month IS NOT NULL GROUP BY month HAVING count(*) > 1
UNION ALL
SELECT 'valuation_layers' AS "table", 'layer_id' AS "column", CAST(layer_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM valuation_layers WHERE layer_id IS NOT NULL GROUP BY layer_id HAVING count(*) > 1
UNION ALL
SELECT 'move_lines' AS "table", 'move_line_id' AS "column", CAST(move_line_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM move_lines WHERE move_line_id IS NOT NULL GROUP BY move_line_id HAVING count(*) > 1
UNION ALL
SELECT 'moves' AS "table", 'move_id' AS "column", CAST(move_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM moves WHERE move_id IS NOT NULL GROUP BY move_id HAVING count(*) > 1
UNION ALL
SELECT 'pickings' AS "table", 'picking_id' AS "column", CAST(picking_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM pickings WHERE picking_id IS NOT NULL GROUP BY picking_id HAVING count(*) > 1
UNION ALL
SELECT 'picking_types' AS "table", 'picking_type_id' AS "column", CAST(picking_type_id AS VARCHAR) AS value, count(*)::BIGINT AS occurrences FROM picking_types WHERE picking_type_id IS NOT NULL GROUP BY picking_type_id HAVING count(*) > 1
