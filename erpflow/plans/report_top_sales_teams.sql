SELECT row_number() OVER (ORDER BY amount DESC, team_id ASC)::INTEGER AS rank, team_id, orders, amount
FROM (
  SELECT team_id::BIGINT AS team_id, count(DISTINCT id)::BIGINT AS orders, coalesce(sum(amount_total), 0.0)::DOUBLE AS amount
  FROM sale_order
  WHERE state IN ('sale', 'done') AND team_id IS NOT NULL
  GROUP BY team_id
)
ORDER BY amount DESC, team_id ASC
LIMIT 10
