-- uses: valuation_layers, monthly_stock_value
WITH cost AS (
  SELECT date_trunc('month', l.create_date)::DATE AS month, -sum(l.value) AS delivered_cost, count(*) AS delivery_layers
  FROM stock_valuation_layer l
  WHERE l.value < 0 AND l.stock_move_id IN (
    SELECT m.id FROM stock_move m
    JOIN stock_picking p ON p.id = m.picking_id AND lower(trim(p.state)) = 'done'
    JOIN stock_picking_type t ON t.id = p.picking_type_id AND lower(trim(t.code)) = 'outgoing')
  GROUP BY 1
), months AS (
  SELECT month FROM cost UNION SELECT month FROM monthly_stock_value
), held AS (
  SELECT m.month, v.product_id, max_by(v.stock_value, v.month) AS stock_value
  FROM months m JOIN monthly_stock_value v ON v.month <= m.month
  GROUP BY m.month, v.product_id
), stock AS (
  SELECT month, round(sum(stock_value), 2) AS stock_value FROM held GROUP BY month
)
SELECT m.month,
       coalesce(c.delivered_cost, 0.0)::DOUBLE AS delivered_cost,
       coalesce(c.delivery_layers, 0)::BIGINT AS delivery_layers,
       s.stock_value::DOUBLE AS stock_value,
       CASE WHEN s.stock_value <> 0 THEN coalesce(c.delivered_cost, 0.0) / s.stock_value END AS turnover
FROM months m LEFT JOIN cost c ON c.month = m.month LEFT JOIN stock s ON s.month = m.month
