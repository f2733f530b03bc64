WITH s AS (
  SELECT date_trunc('month', date_order)::DATE AS month, sum(amount_total) AS amount, count(*) AS orders
  FROM sale_order WHERE state IN ('sale', 'done') GROUP BY 1
), p AS (
  SELECT date_trunc('month', date_order)::DATE AS month, sum(amount_total) AS amount, count(*) AS orders
  FROM purchase_order WHERE state IN ('purchase', 'done') GROUP BY 1
)
SELECT coalesce(s.month, p.month) AS month,
       coalesce(s.amount, 0.0)::DOUBLE AS sales_amount, coalesce(s.orders, 0)::BIGINT AS sales_orders,
       coalesce(p.amount, 0.0)::DOUBLE AS purchase_amount, coalesce(p.orders, 0)::BIGINT AS purchase_orders
FROM s FULL OUTER JOIN p ON s.month = p.month
