-- uses: product_month_panel
SELECT month,
       sum(CASE WHEN is_slow_moving = 1 THEN stock_value ELSE 0.0 END)::DOUBLE AS numerator,
       sum(stock_value)::DOUBLE AS denominator,
       CASE WHEN sum(stock_value) <> 0 THEN sum(CASE WHEN is_slow_moving = 1 THEN stock_value ELSE 0.0 END) / sum(stock_value) END AS ratio,
       CASE WHEN sum(stock_value) <> 0 THEN sum(CASE WHEN is_slow_moving = 1 THEN stock_value ELSE 0.0 END) / sum(stock_value) <= 0.25 END AS target_met
FROM product_month_panel
WHERE stock_value IS NOT NULL
GROUP BY month
