-- uses: monthly_movement
WITH filled AS (
  SELECT product_id, month,
         coalesce(txn_count, 0)::DOUBLE AS f1, coalesce(total_qty, 0.0) AS f2,
         coalesce(avg_qty, 0.0) AS f3, coalesce(max_qty, 0.0) AS f4
  FROM monthly_movement
), stats AS (
  SELECT avg(f1) AS m1, stddev_pop(f1) AS s1, avg(f2) AS m2, stddev_pop(f2) AS s2,
         avg(f3) AS m3, stddev_pop(f3) AS s3, avg(f4) AS m4, stddev_pop(f4) AS s4
  FROM filled
)
SELECT product_id, month,
       CASE WHEN s1 > 0 THEN (f1 - m1) / s1 ELSE 0.0 END AS z_txn_count,
       CASE WHEN s2 > 0 THEN (f2 - m2) / s2 ELSE 0.0 END AS z_total_qty,
       CASE WHEN s3 > 0 THEN (f3 - m3) / s3 ELSE 0.0 END AS z_avg_qty,
       CASE WHEN s4 > 0 THEN (f4 - m4) / s4 ELSE 0.0 END AS z_max_qty
FROM filled, stats
