-- uses: purchase_receipts
WITH rows AS (
  SELECT po.date_order >= TIMESTAMP '2026-11-01 00:00:00' AS cur, po.amount_total,
         epoch(r.last_received_at - r.ordered_at) / 86400.0 AS lead
  FROM purchase_order po
  LEFT JOIN (SELECT * FROM purchase_receipts WHERE last_received_at IS NOT NULL) r ON r.order_id = po.id
  WHERE po.date_order >= TIMESTAMP '2026-10-02 00:00:00' AND po.date_order < TIMESTAMP '2026-12-01 00:00:00'
    AND po.state IN ('purchase', 'done')
), v AS (
  SELECT count(*) FILTER (WHERE cur)::DOUBLE AS oc, count(*) FILTER (WHERE NOT cur)::DOUBLE AS op,
         coalesce(sum(amount_total) FILTER (WHERE cur), 0.0) AS ac,
         coalesce(sum(amount_total) FILTER (WHERE NOT cur), 0.0) AS ap,
         ceil(avg(lead) FILTER (WHERE cur)) AS lc, ceil(avg(lead) FILTER (WHERE NOT cur)) AS lp
  FROM rows
), m AS (
  SELECT 'orders' AS measure, oc AS current, op AS previous FROM v
  UNION ALL SELECT 'amount', ac, ap FROM v
  UNION ALL SELECT 'average_order', CASE WHEN oc <> 0 THEN ac / oc END, CASE WHEN op <> 0 THEN ap / op END FROM v
  UNION ALL SELECT 'lead_days', lc, lp FROM v
)
SELECT measure, current::DOUBLE AS current, previous::DOUBLE AS previous,
       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS change
FROM m
