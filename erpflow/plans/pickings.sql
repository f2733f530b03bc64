SELECT id::BIGINT AS picking_id, picking_type_id::BIGINT AS picking_type_id, partner_id::BIGINT AS partner_id,
       company_id::BIGINT AS company_id, location_id::BIGINT AS location_id, location_dest_id::BIGINT AS location_dest_id,
       nullif(name, '') AS picking_name, nullif(origin, '') AS origin, nullif(state, '') AS state,
       nullif(move_type, '') AS move_type,
       date_trunc('second', scheduled_date) AS scheduled_at, date_trunc('second', date_deadline) AS deadline_at,
       date_trunc('second', date_done) AS done_at, date_trunc('second', date) AS picked_at,
       CASE WHEN has_deadline_issue THEN 'True' WHEN NOT has_deadline_issue THEN 'False' ELSE '' END AS has_deadline_issue_raw,
       CASE WHEN is_locked THEN 'True' WHEN NOT is_locked THEN 'False' ELSE '' END AS is_locked_raw,
       CASE WHEN printed THEN 'True' WHEN NOT printed THEN 'False' ELSE '' END AS printed_raw,
       nullif(note, '') AS note, sale_id::BIGINT AS sale_id,
       date_trunc('second', create_date) AS created_at, date_trunc('second', write_date) AS updated_at
FROM stock_picking
WHERE id IS NOT NULL
