-- uses: monthly_movement
SELECT product_id, month,
       CASE WHEN coalesce(gap_days >= 30, false) OR coalesce(total_qty < 10, false) THEN 1 ELSE 0 END::INTEGER AS is_slow_moving,
       CASE WHEN coalesce(gap_days >= 30, false) AND coalesce(total_qty < 10, false) THEN 'recency_and_qty'
            WHEN coalesce(gap_days >= 30, false) THEN 'recency'
            WHEN coalesce(total_qty < 10, false) THEN 'qty'
            ELSE 'none' END AS reason
FROM monthly_movement
