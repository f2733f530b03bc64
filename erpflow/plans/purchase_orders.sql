SELECT id::BIGINT AS order_id,
       coalesce(name, '') AS order_name,
       date_trunc('second', date_order) AS ordered_at,
       amount_total::DOUBLE AS amount_total,
       coalesce(state, '') AS state
FROM purchase_order
WHERE id IS NOT NULL AND date_order IS NOT NULL
