SELECT coalesce(sum(value), 0.0)::DOUBLE AS total_value, count(*)::BIGINT AS layers
FROM stock_valuation_layer
WHERE product_id IN (
  SELECT p.id FROM product_product p
  WHERE p.product_tmpl_id IN (SELECT t.id FROM product_template t WHERE t.detailed_type = 'product')
)
