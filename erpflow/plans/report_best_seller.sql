-- uses: _delivered_lines, products
WITH per_product AS (
  SELECT product_id, sum(quantity) AS units FROM _delivered_lines GROUP BY product_id
), best_product AS (
  SELECT 'product' AS dimension, product_id AS id, units FROM per_product
  ORDER BY units DESC NULLS LAST, product_id ASC LIMIT 1
), per_category AS (
  SELECT pr.category_id AS id, sum(pp.units) AS units
  FROM per_product pp JOIN products pr ON pr.product_id = pp.product_id
  WHERE pr.category_id IS NOT NULL GROUP BY pr.category_id
), best_category AS (
  SELECT 'category' AS dimension, id, units FROM per_category ORDER BY units DESC NULLS LAST, id ASC LIMIT 1
)
SELECT dimension, id::BIGINT AS id, units::DOUBLE AS units FROM best_product
UNION ALL
SELECT dimension, id::BIGINT AS id, units::DOUBLE AS units FROM best_category
