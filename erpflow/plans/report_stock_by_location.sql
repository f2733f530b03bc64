SELECT location_id::BIGINT AS location_id, sum(quantity)::DOUBLE AS on_hand, sum(reserved_quantity)::DOUBLE AS reserved,
       count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS quants
FROM stock_quant
WHERE location_id IN (8, 18) OR location_id BETWEEN 30 AND 45
GROUP BY location_id
