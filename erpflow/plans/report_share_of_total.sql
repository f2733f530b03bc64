WITH confirmed AS (SELECT * FROM sale_order WHERE state IN ('sale', 'done')),
total AS (SELECT sum(amount_total) AS total FROM confirmed)
SELECT partner_id::BIGINT AS partner_id, coalesce(sum(amount_total), 0.0)::DOUBLE AS amount,
       CASE WHEN (SELECT total FROM total) <> 0 THEN coalesce(sum(amount_total), 0.0) / (SELECT total FROM total) END AS share
FROM confirmed
GROUP BY partner_id
