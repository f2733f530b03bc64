-- uses: monthly_movement, slow_moving_flag, valuation_layers, monthly_stock_value
SELECT coalesce(m.product_id, v.product_id) AS product_id, coalesce(m.month, v.month) AS month,
       m.txn_count, m.total_qty, m.gap_days, v.stock_value,
       coalesce(f.is_slow_moving, 1)::INTEGER AS is_slow_moving
FROM monthly_movement m
JOIN slow_moving_flag f ON f.product_id = m.product_id AND f.month = m.month
FULL OUTER JOIN monthly_stock_value v ON v.product_id = m.product_id AND v.month = m.month
