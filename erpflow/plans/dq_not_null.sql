-- uses: products, stock_on_hand, sales_orders, purchase_orders, purchase_receipts, sales_targets, purchase_budgets, valuation_layers, monthly_stock_value, monthly_movement, move_lines, moves, pickings, picking_types
SELECT 'products' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM products
UNION ALL
SELECT 'stock_on_hand' AS "table", 'quant_id' AS "column", count(*) FILTER (WHERE quant_id IS NULL)::BIGINT AS failures FROM stock_on_hand
UNION ALL
SELECT 'stock_on_hand' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM stock_on_hand
UNION ALL
SELECT 'stock_on_hand' AS "table", 'quantity' AS "column", count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS failures FROM stock_on_hand
UNION ALL
SELECT 'sales_orders' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS "table", 'ordered_at' AS "column", count(*) FILTER (WHERE ordered_at IS NULL)::BIGINT AS failures FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS "table", 'amount_total' AS "column", count(*) FILTER (WHERE amount_total IS NULL)::BIGINT AS failures FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS "table", 'state' AS "column", count(*) FILTER (WHERE state IS NULL)::BIGINT AS failures FROM sales_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'ordered_at' AS "column", count(*) FILTER (WHERE ordered_at IS NULL)::BIGINT AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'amount_total' AS "column", count(*) FILTER (WHERE amount_total IS NULL)::BIGINT AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'state' AS "column", count(*) FILTER (WHERE state IS NULL)::BIGINT AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_receipts' AS "table", 'order_id' AS "column", count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS failures FROM purchase_receipts
UNION ALL
SELECT 'purchase_receipts' AS "table", 'ordered_at' AS "column", count(*) FILTER (WHERE ordered_at IS NULL)::BIGINT AS failures FROM purchase_receipts
UNION ALL
SELECT 'purchase_receipts' AS "table", 'planned_at' AS "column", count(*) FILTER (WHERE planned_at IS NULL)::BIGINT AS failures FROM purchase_receipts
UNION ALL
SELECT 'sales_targets' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL)::BIGINT AS failures FROM sales_targets
UNION ALL
SELECT 'sales_targets' AS "table", 'target_sales' AS "column", count(*) FILTER (WHERE target_sales IS NULL)::BIGINT AS failures FROM sales_targets
UNION ALL
SELECT 'purchase_budgets' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL)::BIGINT AS failures FROM purchase_budgets
UNION ALL
SELECT 'purchase_budgets' AS "table", 'budget' AS "column", count(*) FILTER (WHERE budget IS NULL)::BIGINT AS failures FROM purchase_budgets
UNION ALL
SELECT 'valuation_layers' AS "table", 'layer_id' AS "column", count(*) FILTER (WHERE layer_id IS NULL)::BIGINT AS failures FROM valuation_layers
UNION ALL
SELECT 'valuation_layers' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM valuation_layers
UNION ALL
SELECT 'valuation_layers' AS "table", 'created_at' AS "column", count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS failures FROM valuation_layers
UNION ALL
SELECT 'valuation_layers' AS "table", 'remaining_value' AS "column", count(*) FILTER (WHERE remaining_value IS NULL)::BIGINT AS failures FROM valuation_layers
UNION ALL
SELECT 'monthly_stock_value' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL)::BIGINT AS failures FROM monthly_stock_value
UNION ALL
SELECT 'monthly_stock_value' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM monthly_stock_value
UNION ALL
SELECT 'monthly_stock_value' AS "table", 'stock_value' AS "column", count(*) FILTER (WHERE stock_value IS NULL)::BIGINT AS failures FROM monthly_stock_value
UNION ALL
SELECT 'monthly_movement' AS "table", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS failures FROM monthly_movement
UNION ALL
SELECT 'monthly_movement' AS "table", 'month' AS "column", count(*) FILTER (WHERE month IS NULL)::BIGINT AS failures FROM monthly_movement
UNION ALL
SELECT 'monthly_movement' AS "table", 'txn_count' AS "column", count(*) FILTER (WHERE txn_count IS NULL)::BIGINT AS failures FROM monthly_movement
UNION ALL
SELECT 'monthly_movement' AS "table", 'total_qty' AS "column", count(*) FILTER (WHERE total_qty IS NULL)::BIGINT AS failures FROM monthly_movement
UNION ALL
SELECT 'monthly_movement' AS "table", 'gap_days' AS "column", count(*) FILTER (WHERE gap_days IS NULL)::BIGINT AS failures FROM monthly_movement
UNION ALL
SELECT 'move_lines' AS "table", 'move_line_id' AS "column", count(*) FILTER (WHERE move_line_id IS NULL)::BIGINT AS failures FROM move_lines
UNION ALL
SELECT 'moves' AS "table", 'move_id' AS "column", count(*) FILTER (WHERE move_id IS NULL)::BIGINT AS failures FROM moves
UNION ALL
SELECT 'pickings' AS "table", 'picking_id' AS "column", count(*) FILTER (WHERE picking_id IS NULL)::BIGINT AS failures FROM pickings
UNION ALL
SELECT 'picking_types' AS "table", 'picking_type_id' AS "column", count(*) FILTER (WHERE picking_type_id IS NULL)::BIGINT AS failures FROM picking_types
