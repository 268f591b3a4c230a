WITH cells(column_name, value, table_name) AS (
    SELECT *, 'products'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM products) ON *)
    UNION ALL SELECT *, 'shop_customers'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_customers) ON *)
    UNION ALL SELECT *, 'shop_orders'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_orders) ON *)
    UNION ALL SELECT *, 'order_items'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM order_items) ON *)
),
sizes(table_name, row_count) AS (
    SELECT 'products', count(*) FROM products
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
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value)::INT
           AS value_rank,
       value AS value_text, n AS row_count, n / c.row_count AS row_share
FROM counted JOIN source_columns c USING (table_name, column_name)
WHERE data_type IN ('string', 'int', 'bigint')
QUALIFY value_rank <= 10
