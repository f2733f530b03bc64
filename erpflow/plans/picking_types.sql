SELECT id::BIGINT AS picking_type_id, nullif(name, '') AS type_name, nullif(code, '') AS code,
       warehouse_id::BIGINT AS warehouse_id, company_id::BIGINT AS company_id,
       CASE WHEN active THEN 'True' WHEN NOT active THEN 'False' END AS active_raw,
       date_trunc('second', create_date) AS created_at, date_trunc('second', write_date) AS updated_at
FROM stock_picking_type
WHERE id IS NOT NULL
