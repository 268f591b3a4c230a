WITH candidates(candidate, table_name, key_columns) AS (
    VALUES (1, 'shop_orders', 'order_id'),
           (2, 'order_items', 'order_id,line_no'),
           (3, 'order_items', 'order_id,product_id'),
           (4, 'shop_customers', 'customer_id'),
           (5, 'shop_customers', 'email'),
           (6, 'stock_counts', 'count_id'),
           (7, 'stock_counts', 'store_id,product_id,counted_at'),
           (8, 'order_feed', 'message_id')
),
key_values(candidate, value) AS (
    SELECT 1, order_id::TEXT FROM shop_orders
    UNION ALL SELECT 2, order_id || '/' || line_no FROM order_items
    UNION ALL SELECT 3, order_id || '/' || product_id FROM order_items
    UNION ALL SELECT 4, customer_id::TEXT FROM shop_customers
    UNION ALL SELECT 5, email::TEXT FROM shop_customers
    UNION ALL SELECT 6, count_id::TEXT FROM stock_counts
    UNION ALL SELECT 7, store_id || '/' || product_id || '/' || counted_at FROM stock_counts
    UNION ALL SELECT 8, message_id::TEXT FROM order_feed
),
counted AS (SELECT candidate, value, count(*) AS n FROM key_values GROUP BY ALL)
SELECT table_name, key_columns, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_key_rows,
       count(value) AS distinct_keys, count(value) FILTER (n > 1) AS duplicated_keys,
       null_key_rows = 0 AND duplicated_keys = 0 AS is_key
FROM candidates LEFT JOIN counted USING (candidate)
GROUP BY table_name, key_columns
