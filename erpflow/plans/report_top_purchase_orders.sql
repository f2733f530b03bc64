SELECT row_number() OVER (ORDER BY amount_total DESC, id ASC)::INTEGER AS rank,
       id::BIGINT AS order_id, name AS order_name, partner_id::BIGINT AS partner_id, date_order AS ordered_at,
       date_planned AS planned_at, amount_total::DOUBLE AS amount_total, state
FROM purchase_order
WHERE state IN ('purchase', 'done') AND amount_total IS NOT NULL
ORDER BY amount_total DESC, id ASC
LIMIT 40
