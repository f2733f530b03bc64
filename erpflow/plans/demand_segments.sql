-- uses: cluster_profile
SELECT cluster_id,
       CASE WHEN mean_txn_count = max(mean_txn_count) OVER () AND mean_avg_qty = min(mean_avg_qty) OVER () THEN 'frequent_small'
            WHEN mean_txn_count = min(mean_txn_count) OVER () AND mean_avg_qty = max(mean_avg_qty) OVER () THEN 'rare_bulk'
            ELSE 'balanced_regular' END AS demand_segment
FROM cluster_profile
