-- uses: sales_orders, purchase_orders, picking_types
SELECT 'sales_orders' AS "table", 'state' AS "column", state AS value, count(*)::BIGINT AS rows
FROM sales_orders WHERE state IS NOT NULL AND state NOT IN ('draft', 'sent', 'sale', 'done', 'cancel') GROUP BY state
UNION ALL
SELECT 'purchase_orders', 'state', state, count(*)::BIGINT
FROM purchase_orders WHERE state IS NOT NULL AND state NOT IN ('draft', 'purchase', 'done', 'cancel') GROUP BY state
UNION ALL
SELECT 'picking_types', 'code', code, count(*)::BIGINT
FROM picking_types WHERE code IS NOT NULL AND code NOT IN ('incoming', 'outgoing', 'internal') GROUP BY code
