SELECT row_number() OVER (ORDER BY amount_total_signed DESC, id)::INT AS rank, id AS invoice_id, name, partner_id, invoice_date,
       invoice_date_due, amount_untaxed_signed, amount_total_signed, payment_state, state
FROM account_move
WHERE move_type = 'out_invoice' AND state NOT IN ('draft', 'cancel')
ORDER BY rank LIMIT 10
