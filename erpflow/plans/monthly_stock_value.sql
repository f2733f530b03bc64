-- uses: valuation_layers
SELECT month, product_id, greatest(remaining_value, 0.0) AS stock_value
FROM (
  SELECT product_id, remaining_value, date_trunc('month', created_at)::DATE AS month,
         row_number() OVER (PARTITION BY product_id, date_trunc('month', created_at)
                            ORDER BY created_at DESC, layer_id DESC) AS rn
  FROM valuation_layers
  WHERE product_id IS NOT NULL AND created_at IS NOT NULL
)
WHERE rn = 1
