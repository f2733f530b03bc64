WITH delivery AS (
  SELECT DISTINCT sale_id, id FROM stock_picking WHERE sale_id IS NOT NULL
), moved AS (
  SELECT d.sale_id,
         sum(m.product_uom_qty) FILTER (m.state IS DISTINCT FROM 'cancel') AS demanded,
         sum(m.quantity) FILTER (m.state = 'done') AS delivered
  FROM delivery d JOIN stock_move m ON m.picking_id = d.id
  GROUP BY d.sale_id
)
SELECT o.id AS order_id, o.date_order AS ordered_at, o.amount_total AS ordered_amount,
       coalesce(m.demanded, 0) AS demanded_qty, coalesce(m.delivered, 0) AS delivered_qty,
       (SELECT max(p.date_done) FROM stock_picking p WHERE p.sale_id = o.id) AS last_delivered_at,
       coalesce((SELECT sum(a.amount_total_signed) FROM account_move a
                 WHERE a.state = 'posted' AND a.move_type IN ('out_invoice', 'out_refund')
                   AND a.invoice_origin = o.name AND o.name <> ''), 0) AS invoiced_amount,
       coalesce((SELECT sum(a.amount_residual_signed) FROM account_move a
                 WHERE a.state = 'posted' AND a.move_type IN ('out_invoice', 'out_refund')
                   AND a.invoice_origin = o.name AND o.name <> ''), 0) AS unpaid_amount
FROM sale_order o LEFT JOIN moved m ON m.sale_id = o.id
WHERE o.state IN ('sale', 'done')
