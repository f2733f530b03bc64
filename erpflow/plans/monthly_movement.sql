-- uses: _delivered_lines
SELECT product_id,
       date_trunc('month', moved_at)::DATE AS month,
       count(*)::BIGINT AS txn_count,
       sum(quantity) AS total_qty,
       avg(quantity) AS avg_qty,
       max(quantity) AS max_qty,
       date_diff('day', max(moved_at)::DATE, (date_trunc('month', moved_at) + INTERVAL 1 MONTH)::DATE)::INTEGER AS gap_days
FROM _delivered_lines
GROUP BY product_id, date_trunc('month', moved_at)
