-- uses: monthly_movement
WITH firsts AS (
  SELECT product_id, min(month) AS first_month FROM monthly_movement GROUP BY product_id
), grid AS (
  SELECT f.product_id, g.month::DATE AS month
  FROM firsts f, LATERAL (SELECT unnest(generate_series(f.first_month::TIMESTAMP, DATE '2026-12-01'::TIMESTAMP, INTERVAL 1 MONTH)) AS month) g
  WHERE f.first_month <= DATE '2026-12-01'
), filled AS (
  SELECT g.product_id, g.month, m.total_qty, m.month IS NOT NULL AS has_row,
         max((m.month + INTERVAL 1 MONTH)::DATE - m.gap_days) OVER (PARTITION BY g.product_id ORDER BY g.month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_sale_day
  FROM grid g LEFT JOIN monthly_movement m ON m.product_id = g.product_id AND m.month = g.month
), shaped AS (
  SELECT product_id, month,
         date_diff('day', last_sale_day, (month + INTERVAL 1 MONTH)::DATE)::INTEGER AS gap_days,
         CASE WHEN has_row THEN total_qty ELSE 0.0 END AS total_qty
  FROM filled
)
SELECT product_id, month, gap_days, total_qty,
       CASE WHEN coalesce(gap_days >= 30, false) OR coalesce(total_qty < 10, false) THEN 1 ELSE 0 END::INTEGER AS is_slow_moving,
       CASE WHEN coalesce(gap_days >= 30, false) AND coalesce(total_qty < 10, false) THEN 'recency_and_qty'
            WHEN coalesce(gap_days >= 30, false) THEN 'recency'
            WHEN coalesce(total_qty < 10, false) THEN 'qty'
            ELSE 'none' END AS reason
FROM shaped
