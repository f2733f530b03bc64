SELECT date_trunc('month', invoice_date)::DATE AS month, round(sum(amount_untaxed_signed), 2) AS amount
FROM account_move
WHERE move_type IN ('out_invoice', 'out_refund') AND state NOT IN ('draft', 'cancel')
GROUP BY 1
