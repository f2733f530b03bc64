WITH layers AS (
  SELECT product_id, id, quantity < 0 AS is_issue, unit_cost, abs(quantity)::DECIMAL(28, 8) AS units,
         sum(abs(quantity)::DECIMAL(28, 8)) OVER (PARTITION BY product_id, quantity < 0 ORDER BY create_date, id) AS upto
  FROM stock_valuation_layer WHERE quantity <> 0
), receipts AS (FROM layers WHERE NOT is_issue), issues AS (FROM layers WHERE is_issue),
totals AS (
  SELECT product_id, coalesce(sum(units) FILTER (is_issue), 0) AS issued, coalesce(sum(units) FILTER (NOT is_issue), 0) AS received
  FROM layers GROUP BY product_id
), pairs AS (
  SELECT i.product_id, i.id AS issue_id, r.id AS receipt_id, r.unit_cost,
         least(i.upto, r.upto) - greatest(i.upto - i.units, r.upto - r.units) AS quantity
  FROM issues i JOIN receipts r ON r.product_id = i.product_id AND r.upto > i.upto - i.units AND i.upto > r.upto - r.units
  UNION ALL
  SELECT l.product_id, CASE WHEN is_issue THEN id END, CASE WHEN NOT is_issue THEN id END, CASE WHEN NOT is_issue THEN unit_cost END,
         upto - greatest(upto - units, CASE WHEN is_issue THEN received ELSE issued END)
  FROM layers l JOIN totals t ON t.product_id = l.product_id
)
SELECT product_id, issue_id, receipt_id, quantity::DOUBLE AS quantity, unit_cost, quantity::DOUBLE * unit_cost AS cost
FROM pairs WHERE quantity > 0.000001
