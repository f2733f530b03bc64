-- uses: purchase_receipts
SELECT date_trunc('month', last_received_at)::DATE AS month,
       count(*) FILTER (WHERE last_received_at::DATE <= planned_at::DATE)::DOUBLE AS numerator,
       count(*)::DOUBLE AS denominator,
       count(*) FILTER (WHERE last_received_at::DATE <= planned_at::DATE)::DOUBLE / count(*) AS ratio,
       count(*) FILTER (WHERE last_received_at::DATE <= planned_at::DATE)::DOUBLE / count(*) >= 0.9 AS target_met
FROM purchase_receipts
WHERE state IN ('purchase', 'done') AND last_received_at IS NOT NULL
GROUP BY 1
