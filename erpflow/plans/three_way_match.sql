WITH receipt AS (
  SELECT DISTINCT p.origin, p.id FROM stock_picking p
  WHERE p.origin <> '' AND p.picking_type_id IN (SELECT id FROM stock_picking_type WHERE code = 'incoming')
), matched AS (
  SELECT o.id AS order_id, round(coalesce(o.amount_untaxed, 0), 2) AS ordered_amount,
         coalesce((SELECT sum(m.quantity) FROM receipt r JOIN stock_move m ON m.picking_id = r.id
                   WHERE m.state = 'done' AND r.origin = o.name), 0) AS received_qty,
         round(coalesce((SELECT sum(-a.amount_untaxed_signed) FROM account_move a
                         WHERE a.state = 'posted' AND a.move_type IN ('in_invoice', 'in_refund')
                           AND a.invoice_origin = o.name AND o.name <> ''), 0), 2) AS billed_amount
  FROM purchase_order o
  WHERE o.state IN ('purchase', 'done')
)
SELECT *,
       CASE WHEN billed_amount > 0 AND received_qty = 0 THEN 'billed_not_received'
            WHEN billed_amount = 0 THEN 'not_billed'
            WHEN round(billed_amount * 100) > round(ordered_amount * 100) + 2 THEN 'overbilled'
            WHEN round(billed_amount * 100) < round(ordered_amount * 100) - 2 THEN 'underbilled'
            ELSE 'matched' END AS result
FROM matched
