WITH sold AS (
  SELECT product_id, round(-sum(balance) * 100)::BIGINT AS cents
  FROM account_move_line
  WHERE parent_state = 'posted' AND account_type = 'income' AND product_id IS NOT NULL
  GROUP BY product_id
), summed AS (
  SELECT product_id, cents, row_number() OVER w AS rank, sum(greatest(cents, 0)) OVER w AS upto, sum(greatest(cents, 0)) OVER () AS total
  FROM sold WINDOW w AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, rank, CASE WHEN total <> 0 THEN upto / total END AS cumulative_share,
       CASE WHEN cents <= 0 THEN 'C' WHEN (upto - cents) * 100 < total * 80 THEN 'A'
            WHEN (upto - cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM summed
