-- uses: dq_not_null, dq_unique, dq_accepted_values, dq_relationships, dq_non_negative, dq_unique_key, dq_plan_values
SELECT "table", 'not_null' AS test, "column" AS columns, failures FROM dq_not_null
UNION ALL
SELECT d.t, 'unique', d.c, coalesce((SELECT sum(occurrences) FROM dq_unique u WHERE u."table" = d.t AND u."column" = d.c), 0)::BIGINT
FROM (VALUES ('products', 'product_id'), ('stock_on_hand', 'quant_id'), ('sales_orders', 'order_id'), ('purchase_orders', 'order_id'), ('purchase_receipts', 'order_id'), ('sales_targets', 'month'), ('purchase_budgets', 'month'), ('valuation_layers', 'layer_id'), ('move_lines', 'move_line_id'), ('moves', 'move_id'), ('pickings', 'picking_id'), ('picking_types', 'picking_type_id')) d(t, c)
UNION ALL
SELECT d.t, 'accepted_values', d.c, coalesce((SELECT sum(rows) FROM dq_accepted_values a WHERE a."table" = d.t AND a."column" = d.c), 0)::BIGINT
FROM (VALUES ('sales_orders', 'state'), ('purchase_orders', 'state'), ('picking_types', 'code')) d(t, c)
UNION ALL
SELECT d.t, 'relationships', d.c, coalesce((SELECT sum(rows) FROM dq_relationships r WHERE r."table" = d.t), 0)::BIGINT
FROM (VALUES ('stock_on_hand', 'product_id'), ('valuation_layers', 'product_id'), ('monthly_stock_value', 'product_id'), ('monthly_movement', 'product_id'), ('move_lines', 'product_id'), ('moves', 'product_id')) d(t, c)
UNION ALL
SELECT d.t, 'non_negative', d.c, (SELECT count(*) FROM dq_non_negative n WHERE n."table" = d.t)::BIGINT
FROM (VALUES ('monthly_movement', 'txn_count,total_qty,avg_qty,max_qty,gap_days'), ('monthly_stock_value', 'stock_value')) d(t, c)
UNION ALL
SELECT d.t, 'unique_key', d.c, coalesce((SELECT sum(occurrences) FROM dq_unique_key k WHERE k."table" = d.t), 0)::BIGINT
FROM (VALUES ('monthly_movement', 'product_id,month'), ('monthly_stock_value', 'product_id,month'), ('slow_moving', 'product_id,month')) d(t, c)
UNION ALL
SELECT 'sales_targets,purchase_budgets', 'plan_values', 'target_sales,budget', (SELECT count(*) FROM dq_plan_values)::BIGINT
