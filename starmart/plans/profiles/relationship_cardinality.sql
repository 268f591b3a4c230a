WITH cells(column_name, value, table_name) AS (
    SELECT *, 'stores'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM stores) ON *)
    UNION ALL SELECT *, 'staff'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM staff) ON *)
    UNION ALL SELECT *, 'products'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM products) ON *)
    UNION ALL SELECT *, 'shop_customers'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_customers) ON *)
    UNION ALL SELECT *, 'customer_updates'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM customer_updates) ON *)
    UNION ALL SELECT *, 'shop_orders'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM shop_orders) ON *)
    UNION ALL SELECT *, 'order_items'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM order_items) ON *)
    UNION ALL SELECT *, 'stock_counts'
        FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM stock_counts) ON *)
),
pairs(left_table, right_table, key_column) AS (
    VALUES ('order_items', 'shop_orders', 'order_id'),
           ('order_items', 'products', 'product_id'),
           ('order_items', 'stock_counts', 'product_id'),
           ('stores', 'staff', 'store_id'),
           ('shop_orders', 'shop_customers', 'customer_id'),
           ('shop_orders', 'customer_updates', 'customer_id')
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
lefts AS (FROM pairs JOIN counted ON table_name = left_table AND column_name = key_column),
rights AS (FROM pairs JOIN counted ON table_name = right_table AND column_name = key_column),
sides AS (
    SELECT left_table, right_table, l.n AS on_left, r.n AS on_right
    FROM lefts l FULL JOIN rights r USING (left_table, right_table, value)
)
SELECT left_table, right_table,
       coalesce(max(on_left), 0) AS left_max, coalesce(max(on_right), 0) AS right_max,
       if(left_max <= 1, if(right_max <= 1, '1:1', '1:N'), if(right_max <= 1, 'N:1', 'N:M'))
           AS cardinality,
       coalesce(sum(on_left * on_right), 0)::BIGINT AS joined_rows
FROM pairs LEFT JOIN sides USING (left_table, right_table)
GROUP BY left_table, right_table
