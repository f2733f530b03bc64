WITH rows AS (
  SELECT date_order >= TIMESTAMP '2026-11-01 00:00:00' AS cur, state, amount_total
  FROM sale_order
  WHERE date_order >= TIMESTAMP '2026-10-02 00:00:00' AND date_order < TIMESTAMP '2026-12-01 00:00:00'
), v AS (
  SELECT count(*) FILTER (WHERE cur AND state IN ('draft', 'sent'))::DOUBLE AS qc,
         count(*) FILTER (WHERE NOT cur AND state IN ('draft', 'sent'))::DOUBLE AS qp,
         count(*) FILTER (WHERE cur AND state IN ('sale', 'done'))::DOUBLE AS oc,
         count(*) FILTER (WHERE NOT cur AND state IN ('sale', 'done'))::DOUBLE AS op,
         coalesce(sum(amount_total) FILTER (WHERE cur AND state IN ('sale', 'done')), 0.0) AS rc,
         coalesce(sum(amount_total) FILTER (WHERE NOT cur AND state IN ('sale', 'done')), 0.0) AS rp
  FROM rows
), m AS (
  SELECT 'quotations' AS measure, qc AS current, qp AS previous FROM v
  UNION ALL SELECT 'orders', oc, op FROM v
  UNION ALL SELECT 'revenue', rc, rp FROM v
  UNION ALL SELECT 'average_order', CASE WHEN oc <> 0 THEN rc / oc END, CASE WHEN op <> 0 THEN rp / op END FROM v
)
SELECT measure, current::DOUBLE AS current, previous::DOUBLE AS previous,
       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS change
FROM m
