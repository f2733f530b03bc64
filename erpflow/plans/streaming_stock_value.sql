-- uses: valuation_layers, monthly_stock_value
SELECT * FROM monthly_stock_value
