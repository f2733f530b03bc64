-- uses: monthly_movement
SELECT CASE WHEN txn_count <= 1 THEN 0 WHEN txn_count <= 4 THEN 1 ELSE 2 END::INTEGER AS cluster_id,
       count(*)::BIGINT AS rows,
       avg(txn_count)::DOUBLE AS mean_txn_count, avg(total_qty) AS mean_total_qty,
       avg(avg_qty) AS mean_avg_qty, avg(max_qty) AS mean_max_qty
FROM monthly_movement
GROUP BY 1
