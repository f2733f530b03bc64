WITH facts AS (
  SELECT 'sales' AS side, date_order, amount_total, unnest(['customer', 'salesperson', 'team', 'total']) AS dimension,
         unnest([partner_id, user_id, team_id, NULL]) AS member_id
  FROM sale_order WHERE state IN ('sale', 'done')
  UNION ALL
  SELECT 'purchases', date_order, amount_total, unnest(['vendor', 'buyer', 'total']), unnest([partner_id, user_id, NULL])
  FROM purchase_order WHERE state IN ('purchase', 'done')
), dated AS (
  SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period,
         unnest([date_trunc('month', date_order)::DATE, date_trunc('quarter', date_order)::DATE, date_trunc('year', date_order)::DATE, NULL]) AS period_start
  FROM facts
)
SELECT side, period, period_start, dimension, member_id, count(*) AS orders, coalesce(sum(amount_total), 0) AS amount
FROM dated GROUP BY ALL
