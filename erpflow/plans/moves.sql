SELECT id::BIGINT AS move_id, picking_id::BIGINT AS picking_id, product_id::BIGINT AS product_id,
       company_id::BIGINT AS company_id, partner_id::BIGINT AS partner_id, location_id::BIGINT AS location_id,
       location_dest_id::BIGINT AS location_dest_id, picking_type_id::BIGINT AS picking_type_id,
       nullif(name, '') AS description, nullif(reference, '') AS reference, nullif(origin, '') AS origin,
       nullif(state, '') AS state,
       product_qty::DOUBLE AS product_qty, product_uom_qty::DOUBLE AS product_uom_qty, quantity::DOUBLE AS quantity,
       date_trunc('second', date) AS moved_at, date_trunc('second', date_deadline) AS deadline_at,
       price_unit::DOUBLE AS price_unit, sale_line_id::BIGINT AS sale_line_id, purchase_line_id::BIGINT AS purchase_line_id,
       date_trunc('second', create_date) AS created_at, date_trunc('second', write_date) AS updated_at
FROM stock_move
WHERE id IS NOT NULL
