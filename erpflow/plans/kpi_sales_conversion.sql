-- uses: sales_orders
SELECT date_trunc('month', ordered_at)::DATE AS month,
       count(*) FILTER (WHERE state IN ('sale', 'done'))::DOUBLE AS numerator,
       count(*)::DOUBLE AS denominator,
       count(*) FILTER (WHERE state IN ('sale', 'done'))::DOUBLE / count(*) AS ratio,
       count(*) FILTER (WHERE state IN ('sale', 'done'))::DOUBLE / count(*) >= 0.7 AS target_met
FROM sales_orders
GROUP BY 1
