SELECT id::BIGINT AS move_line_id, picking_id::BIGINT AS picking_id, move_id::BIGINT AS move_id,
       product_id::BIGINT AS product_id, company_id::BIGINT AS company_id, location_id::BIGINT AS location_id,
       location_dest_id::BIGINT AS location_dest_id,
       nullif(state, '') AS state, nullif(reference, '') AS reference,
       nullif(description_picking, '') AS description_picking, nullif(lot_name, '') AS lot_name,
       quantity::DOUBLE AS quantity, quantity_product_uom::DOUBLE AS quantity_product_uom,
       date_trunc('second', date) AS moved_at, date_trunc('second', create_date) AS created_at,
       date_trunc('second', write_date) AS updated_at
FROM stock_move_line
WHERE id IS NOT NULL
