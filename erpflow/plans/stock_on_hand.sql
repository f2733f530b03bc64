SELECT id::BIGINT AS quant_id, product_id::BIGINT AS product_id, location_id::BIGINT AS location_id,
       quantity::DOUBLE AS quantity
FROM stock_quant
WHERE id IS NOT NULL AND quantity IS NOT NULL
