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
typed AS (
    SELECT table_name, column_name, value,
           regexp_matches(data_type, 'int|double|decimal') AS is_number,
           if(is_number, try_cast(value AS DOUBLE), NULL) AS number,
           if(is_number AND data_type <> 'double', try_cast(value AS DECIMAL(30, 2)), NULL)
               AS exact,
           CASE WHEN data_type = 'timestamp_ntz' THEN value[:19] WHEN NOT is_number THEN value END
               AS shown
    FROM cells JOIN source_columns USING (table_name, column_name)
    WHERE NOT (data_type = 'double' AND value LIKE '%nan')
)
SELECT table_name, column_name,
       count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       coalesce(avg(exact), avg(number)) AS mean_number,
       min(shown) AS min_text, max(shown) AS max_text
FROM source_columns LEFT JOIN typed USING (table_name, column_name)
GROUP BY ALL
