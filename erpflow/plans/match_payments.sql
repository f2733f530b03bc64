WITH payments AS (
  SELECT m.id, m.partner_id, m.date, round(sum(l.balance) * 100)::BIGINT AS cents
  FROM account_move m JOIN account_move_line l ON l.move_id = m.id AND l.account_type = 'asset_cash'
  WHERE m.state = 'posted' AND m.move_type = 'entry' GROUP BY ALL
), documents AS (
  SELECT id, partner_id, date, round((amount_total_signed - amount_residual_signed) * 100)::BIGINT AS cents
  FROM account_move WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund', 'in_invoice', 'in_refund')
), p AS (SELECT *, row_number() OVER (PARTITION BY partner_id, cents ORDER BY date, id) AS n FROM payments WHERE cents <> 0),
d AS (SELECT *, row_number() OVER (PARTITION BY partner_id, cents ORDER BY date, id) AS n FROM documents WHERE cents <> 0)
SELECT p.id AS payment_id, d.id AS document_id, coalesce(p.partner_id, d.partner_id) AS partner_id, coalesce(p.cents, d.cents) / 100 AS amount
FROM p FULL JOIN d ON d.partner_id = p.partner_id AND d.cents = p.cents AND d.n = p.n
