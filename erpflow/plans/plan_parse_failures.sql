SELECT month AS month_text, target_sales AS target_text, problem
FROM (
  SELECT month, target_sales,
         CASE WHEN month IS NULL OR month = '' THEN 'month_missing'
              WHEN NOT regexp_matches(trim(month), '^\d{4}-\d{2}-\d{2}')
                   OR try_cast(substr(trim(month), 1, 10) AS DATE) IS NULL THEN 'month_invalid'
              WHEN target_sales IS NULL
                   OR NOT regexp_matches(trim(target_sales), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                   OR try_cast(trim(target_sales) AS DOUBLE) IS NULL THEN 'target_invalid'
         END AS problem
  FROM target_sales
)
WHERE problem IS NOT NULL
