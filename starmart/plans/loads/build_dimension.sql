SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id,
       coalesce(nullif(trim(product_name, ' '), ''), 'Unknown') AS product_name,
       coalesce(nullif(trim(brand_name, ' '), ''), 'Unknown') AS brand_name,
       coalesce(nullif(trim(c.category_name, ' '), ''), 'Unknown') AS category_name,
       coalesce(nullif(trim(up.category_name, ' '), ''), 'Unknown') AS parent_category_name,
       model_year, list_price
FROM products
LEFT JOIN brands USING (brand_id)
LEFT JOIN categories c USING (category_id)
LEFT JOIN categories up ON up.category_id = c.parent_id
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL
