SELECT p.id::BIGINT AS product_id,
       p.product_tmpl_id::BIGINT AS template_id,
       nullif(p.default_code, '') AS product_code,
       nullif(p.barcode, '') AS barcode,
       nullif(t.name, '') AS product_name,
       nullif(t.detailed_type, '') AS detailed_type,
       nullif(t.type, '') AS product_type,
       t.categ_id::BIGINT AS category_id,
       t.uom_id::BIGINT AS uom_id,
       t.list_price::DOUBLE AS list_price,
       CASE WHEN t.id IS NULL THEN NULL WHEN t.sale_ok THEN 'True' WHEN NOT t.sale_ok THEN 'False' ELSE '' END AS sale_ok_raw,
       CASE WHEN t.id IS NULL THEN NULL WHEN t.purchase_ok THEN 'True' WHEN NOT t.purchase_ok THEN 'False' ELSE '' END AS purchase_ok_raw,
       CASE WHEN t.id IS NULL THEN NULL WHEN t.active THEN 'True' WHEN NOT t.active THEN 'False' ELSE '' END AS active_raw,
       date_trunc('second', p.create_date) AS created_at,
       date_trunc('second', p.write_date) AS updated_at,
       date_trunc('second', t.create_date) AS template_created_at,
       date_trunc('second', t.write_date) AS template_updated_at
FROM product_product p
LEFT JOIN product_template t ON t.id = p.product_tmpl_id
WHERE p.id IS NOT NULL
