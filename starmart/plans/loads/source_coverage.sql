WITH mart AS (
    SELECT order_id, product_id, c.customer_id, b.brand_id
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN brands b USING (brand_id)
    WHERE order_status = 4
),
taken(table_name, mapped_columns, loaded_rows) AS (
    SELECT 'order_items', 5, count(*) FROM mart
    UNION ALL SELECT 'shop_orders', 3, count(DISTINCT order_id) FROM mart
    UNION ALL SELECT 'products', 3, count(DISTINCT product_id) FROM mart
    UNION ALL SELECT 'shop_customers', 2, count(DISTINCT customer_id) FROM mart
    UNION ALL SELECT 'brands', 2, count(DISTINCT brand_id) FROM mart
    UNION ALL SELECT 'stock_counts', 0, 0
),
sizes(table_name, row_count) AS (
    SELECT 'brands', count(*) FROM brands
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'stock_counts', count(*) FROM stock_counts
),
widths AS (
    SELECT table_name, count(*)::INT AS source_columns FROM information_schema.columns GROUP BY ALL
)
SELECT table_name, source_columns, mapped_columns, mapped_columns / source_columns AS column_share,
       row_count AS source_rows, loaded_rows, loaded_rows / nullif(row_count, 0) AS row_share
FROM taken JOIN sizes USING (table_name) JOIN widths USING (table_name)
