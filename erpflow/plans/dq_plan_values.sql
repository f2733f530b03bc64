-- uses: sales_targets, purchase_budgets
SELECT month, target_sales AS value, 'target_sales' AS metric FROM sales_targets WHERE target_sales < 0
UNION ALL
SELECT month, budget, 'budget' FROM purchase_budgets WHERE budget < 0
