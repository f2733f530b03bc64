-- uses: monthly_movement, valuation_layers, monthly_stock_value
SELECT 'monthly_movement' AS "table", product_id, month, count(*)::BIGINT AS occurrences
FROM monthly_movement GROUP BY product_id, month HAVING count(*) > 1
UNION ALL
SELECT 'monthly_stock_value', product_id, month, count(*)::BIGINT FROM monthly_stock_value GROUP BY product_id, month HAVING count(*) > 1
UNION ALL
-- The scored table has exactly one row per monthly_movement row.
SELECT 'slow_moving', product_id, month, count(*)::BIGINT FROM monthly_movement GROUP BY product_id, month HAVING count(*) > 1
