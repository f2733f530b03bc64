SELECT row_number() OVER (ORDER BY amount DESC, partner_id ASC)::INTEGER AS rank, partner_id, orders, amount
FROM (
  SELECT partner_id::BIGINT AS partner_id, count(DISTINCT id)::BIGINT AS orders, coalesce(sum(amount_total), 0.0)::DOUBLE AS amount
  FROM sale_order
  WHERE state IN ('sale', 'done') AND partner_id IS NOT NULL
  GROUP BY partner_id
)
ORDER BY amount DESC, partner_id ASC
LIMIT 10
