SELECT row_number() OVER (ORDER BY amount DESC, user_id ASC)::INTEGER AS rank, user_id, orders, amount
FROM (
  SELECT user_id::BIGINT AS user_id, count(DISTINCT id)::BIGINT AS orders, coalesce(sum(amount_total), 0.0)::DOUBLE AS amount
  FROM sale_order
  WHERE state IN ('sale', 'done') AND user_id IS NOT NULL
  GROUP BY user_id
)
ORDER BY amount DESC, user_id ASC
LIMIT 10
