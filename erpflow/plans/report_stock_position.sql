SELECT product_id::BIGINT AS product_id, sum(quantity)::DOUBLE AS on_hand, sum(reserved_quantity)::DOUBLE AS reserved,
       count(*)::BIGINT AS quants
FROM stock_quant
WHERE (location_id IN (8, 18) OR location_id BETWEEN 30 AND 45) AND product_id IS NOT NULL
GROUP BY product_id
