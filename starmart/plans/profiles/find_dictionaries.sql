WITH cells(column_name, value, table_name) AS (
    SELECT *, 'brands'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM brands) ON *)
    UNION ALL SELECT *, 'categories'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM categories) ON *)
    UNION ALL SELECT *, 'stores'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM stores) ON *)
    UNION ALL SELECT *, 'staff'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM staff) ON *)
    UNION ALL SELECT *, 'products'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM products) ON *)
    UNION ALL SELECT *, 'shop_customers'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_customers) ON *)
    UNION ALL SELECT *, 'shop_orders'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_orders) ON *)
    UNION ALL SELECT *, 'order_items'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM order_items) ON *)
    UNION ALL SELECT *, 'customer_updates'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM customer_updates) ON *)
    UNION ALL SELECT *, 'stock_counts'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM stock_counts) ON *)
    UNION ALL SELECT *, 'order_feed'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM order_feed) ON *)
    UNION ALL SELECT *, 'return_slips'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM return_slips) ON *)
),
sizes(table_name, row_count) AS (
    SELECT 'brands', count(*) FROM brands
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'stores', count(*) FROM stores
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'customer_updates', count(*) FROM customer_updates
    UNION ALL SELECT 'stock_counts', count(*) FROM stock_counts
    UNION ALL SELECT 'order_feed', count(*) FROM order_feed
    UNION ALL SELECT 'return_slips', count(*) FROM return_slips
),
source_columns AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_position, row_count,
           CASE data_type
               WHEN 'INTEGER' THEN 'int'
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type)
           END AS data_type
    FROM information_schema.columns JOIN sizes USING (table_name)
),
counted AS (
    SELECT c.*, count(DISTINCT value) AS value_count
    FROM source_columns c LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
),
lookups AS (
    SELECT k.table_name, column_name, 'table' AS kind, k.value_count,
           string_agg(u.table_name, ',' ORDER BY u.table_name) AS used_by
    FROM counted k JOIN source_columns u USING (column_name)
    WHERE u.table_name <> k.table_name AND k.column_position = 1
      AND k.row_count BETWEEN 1 AND 50 AND k.value_count = k.row_count
      AND k.table_name IN (SELECT table_name FROM source_columns WHERE data_type = 'string')
    GROUP BY ALL
)
SELECT * FROM lookups
UNION ALL
SELECT table_name, column_name, 'code', value_count, NULL
FROM counted ANTI JOIN lookups USING (table_name)
WHERE data_type IN ('string', 'int') AND value_count BETWEEN 1 AND 50
