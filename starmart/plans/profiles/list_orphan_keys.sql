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
foreign_keys(child_table, child_column, parent_table, parent_column) AS (
    VALUES ('products', 'brand_id', 'brands', 'brand_id'),
           ('products', 'category_id', 'categories', 'category_id'),
           ('categories', 'parent_id', 'categories', 'category_id'),
           ('staff', 'manager_id', 'staff', 'staff_id'),
           ('staff', 'store_id', 'stores', 'store_id'),
           ('shop_orders', 'customer_id', 'shop_customers', 'customer_id'),
           ('shop_orders', 'store_id', 'stores', 'store_id'),
           ('shop_orders', 'staff_id', 'staff', 'staff_id'),
           ('order_items', 'order_id', 'shop_orders', 'order_id'),
           ('order_items', 'product_id', 'products', 'product_id')
),
linked AS (
    SELECT k.*, c.value, p.value AS found
    FROM foreign_keys k
    LEFT JOIN cells c ON c.table_name = child_table AND c.column_name = child_column
    LEFT JOIN cells p
           ON p.table_name = parent_table AND p.column_name = parent_column AND p.value = c.value
)
SELECT child_table, child_column, parent_table, value::BIGINT AS key_value, count(*) AS row_count
FROM linked
WHERE value IS NOT NULL AND found IS NULL
GROUP BY ALL
