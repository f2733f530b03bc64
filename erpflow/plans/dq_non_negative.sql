-- uses: monthly_movement, valuation_layers, monthly_stock_value
SELECT 'monthly_movement' AS "table", product_id, month FROM monthly_movement
WHERE txn_count < 0 OR total_qty < 0 OR avg_qty < 0 OR max_qty < 0 OR gap_days < 0
UNION ALL
SELECT 'monthly_stock_value', product_id, month FROM monthly_stock_value WHERE stock_value < 0
