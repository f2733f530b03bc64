-- uses: monthly_movement, cluster_profile, demand_segments
WITH rows AS (
  SELECT CASE WHEN coalesce(m.gap_days >= 30, false) OR coalesce(m.total_qty < 10, false) THEN '1' ELSE '0' END AS flag,
         coalesce(s.demand_segment, 'unknown') AS segment
  FROM monthly_movement m
  LEFT JOIN demand_segments s
    ON s.cluster_id = CASE WHEN m.txn_count <= 1 THEN 0 WHEN m.txn_count <= 4 THEN 1 ELSE 2 END
)
SELECT 'flag' AS dimension, flag AS value, count(*)::BIGINT AS rows FROM rows GROUP BY flag
UNION ALL
SELECT 'segment', segment, count(*)::BIGINT FROM rows GROUP BY segment
