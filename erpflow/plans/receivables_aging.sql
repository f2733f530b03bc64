WITH unpaid AS (
  SELECT partner_id, amount_residual_signed AS amount,
         date_diff('day', coalesce(invoice_date_due, invoice_date, date)::DATE, DATE '2027-01-01') AS overdue
  FROM account_move
  WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund') AND amount_residual_signed <> 0
)
SELECT partner_id,
       round(coalesce(sum(amount) FILTER (overdue <= 0), 0), 2) AS not_due,
       round(coalesce(sum(amount) FILTER (overdue BETWEEN 1 AND 30), 0), 2) AS days_1_30,
       round(coalesce(sum(amount) FILTER (overdue BETWEEN 31 AND 60), 0), 2) AS days_31_60,
       round(coalesce(sum(amount) FILTER (overdue BETWEEN 61 AND 90), 0), 2) AS days_61_90,
       round(coalesce(sum(amount) FILTER (overdue > 90), 0), 2) AS days_over_90,
       round(sum(amount), 2) AS total
FROM unpaid GROUP BY partner_id
