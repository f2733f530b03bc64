-- uses: products
WITH income AS (
  SELECT l.product_id, p.category_id, -balance AS revenue, CASE WHEN balance > 0 THEN -quantity ELSE quantity END AS units
  FROM account_move_line l LEFT JOIN products p ON p.product_id = l.product_id
  WHERE parent_state = 'posted' AND account_type = 'income' AND l.product_id IS NOT NULL
), sums AS (
  SELECT 'product' AS dimension, product_id AS id, round(sum(revenue), 2) AS revenue, sum(units) AS units FROM income GROUP BY product_id
  UNION ALL
  SELECT 'category', category_id, round(sum(revenue), 2), sum(units) FROM income WHERE category_id IS NOT NULL GROUP BY category_id
)
SELECT * FROM sums QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, id) = 1
