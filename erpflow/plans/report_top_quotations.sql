SELECT row_number() OVER (ORDER BY amount_total DESC, id ASC)::INTEGER AS rank,
       id::BIGINT AS order_id, name AS order_name, partner_id::BIGINT AS partner_id, date_order AS ordered_at,
       amount_total::DOUBLE AS amount_total, state
FROM sale_order
WHERE state IN ('draft', 'sent') AND amount_total IS NOT NULL
ORDER BY amount_total DESC, id ASC
LIMIT 10
