WITH line AS (
  SELECT DISTINCT * FROM stock_move_line WHERE lower(trim(state)) = 'done'
), entry AS (
  SELECT product_id, location_dest_id AS location_id, coalesce(quantity, 0) AS booked, 0 AS counted FROM line
  UNION ALL
  SELECT product_id, location_id, -coalesce(quantity, 0), 0 FROM line
  UNION ALL
  SELECT product_id, location_id, 0, coalesce(quantity, 0) FROM stock_quant
)
SELECT product_id, location_id, round(sum(booked), 2) AS booked, round(sum(counted), 2) AS counted,
       round(sum(counted) - sum(booked), 2) AS difference
FROM entry
WHERE location_id IN (8, 18) OR location_id BETWEEN 30 AND 45
GROUP BY product_id, location_id
