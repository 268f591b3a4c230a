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
ids AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS filled
    FROM cells JOIN source_columns USING (table_name, column_name)
    WHERE data_type = 'bigint'
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       count(DISTINCT value) AS shared_values, count(*) / c.filled AS matched_share,
       shared_values / p.row_count AS parent_used_share,
       matched_share >= 0.98 AND parent_used_share >= 0.9 AS suggested
FROM ids c JOIN ids p USING (value)
WHERE p.column_position = 1 AND p.table_name <> 'order_items'
  AND (c.table_name, c.column_name) <> (p.table_name, p.column_name)
GROUP BY c.table_name, c.column_name, p.table_name, c.filled, p.row_count
