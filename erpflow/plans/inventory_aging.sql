WITH aged AS (
  SELECT product_id, quantity, date_diff('day', in_date::DATE, DATE '2026-12-01') AS age
  FROM stock_quant
  WHERE (location_id IN (8, 18) OR location_id BETWEEN 30 AND 45) AND in_date IS NOT NULL
)
SELECT CASE WHEN age < 0 THEN 'future'
            WHEN age <= 30 THEN '0-30'
            WHEN age <= 90 THEN '31-90'
            WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365'
            ELSE '366+' END AS age_band,
       count(*)::BIGINT AS quants,
       count(DISTINCT product_id)::BIGINT AS products,
       sum(quantity)::DOUBLE AS on_hand
FROM aged
GROUP BY 1
