SELECT 'sale_order' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM sale_order
UNION ALL
SELECT 'purchase_order' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM purchase_order
UNION ALL
SELECT 'stock_quant' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_quant
UNION ALL
SELECT 'stock_picking' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_picking
UNION ALL
SELECT 'stock_move' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_move
UNION ALL
SELECT 'stock_move_line' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_move_line
UNION ALL
SELECT 'product_product' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM product_product
UNION ALL
SELECT 'product_template' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM product_template
UNION ALL
SELECT 'stock_valuation_layer' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_valuation_layer
UNION ALL
SELECT 'stock_picking_type' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM stock_picking_type
UNION ALL
SELECT 'target_sales' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM target_sales
UNION ALL
SELECT 'purchase_budget' AS source, 'ok' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error FROM purchase_budget
