-- uses: purchase_orders, purchase_budgets
WITH actual AS (
  SELECT date_trunc('month', ordered_at)::DATE AS month, sum(amount_total) AS amount
  FROM purchase_orders WHERE state IN ('purchase', 'done') GROUP BY 1
), planned AS (
  SELECT date_trunc('month', month)::DATE AS month, CASE WHEN count(*) = 1 THEN max(budget) END AS plan
  FROM purchase_budgets WHERE month IS NOT NULL GROUP BY 1
), joined AS (
  SELECT coalesce(a.month, p.month) AS month, coalesce(a.amount, 0.0)::DOUBLE AS numerator, p.plan::DOUBLE AS denominator
  FROM actual a FULL OUTER JOIN planned p ON a.month = p.month
)
SELECT month, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS ratio,
       CASE WHEN denominator <> 0 THEN numerator / denominator <= 0.9 END AS target_met
FROM joined
