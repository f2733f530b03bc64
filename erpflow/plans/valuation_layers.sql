SELECT id::BIGINT AS layer_id, product_id::BIGINT AS product_id, company_id::BIGINT AS company_id,
       categ_id::BIGINT AS category_id, stock_move_id::BIGINT AS move_id, account_move_id::BIGINT AS account_move_id,
       nullif(description, '') AS description,
       quantity::DOUBLE AS quantity, unit_cost::DOUBLE AS unit_cost, value::DOUBLE AS value,
       remaining_qty::DOUBLE AS remaining_qty, remaining_value::DOUBLE AS remaining_value,
       price_diff_value::DOUBLE AS price_diff_value,
       date_trunc('millisecond', create_date) AS created_at, date_trunc('millisecond', write_date) AS updated_at
FROM stock_valuation_layer
WHERE id IS NOT NULL AND product_id IS NOT NULL AND remaining_value IS NOT NULL
