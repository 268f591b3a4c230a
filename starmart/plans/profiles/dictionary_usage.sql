WITH entries(dictionary_name, entry_id, entry_name, used_by) AS (
    SELECT 'brands', brand_id, brand_name, 'products' FROM brands
    UNION ALL SELECT 'categories', category_id, category_name, 'products' FROM categories
    UNION ALL
    SELECT 'stores', store_id, store_name,
           unnest(['staff', 'shop_orders', 'stock_counts', 'order_feed'])
    FROM stores
),
uses(dictionary_name, entry_id, used_by) AS (
    SELECT 'brands', brand_id, 'products' FROM products
    UNION ALL SELECT 'categories', category_id, 'products' FROM products
    UNION ALL SELECT 'stores', store_id, 'staff' FROM staff
    UNION ALL SELECT 'stores', store_id, 'shop_orders' FROM shop_orders
    UNION ALL SELECT 'stores', store_id, 'stock_counts' FROM stock_counts
    UNION ALL SELECT 'stores', store_id, 'order_feed' FROM order_feed
)
SELECT e.*, count(u.entry_id) AS row_count
FROM entries e LEFT JOIN uses u USING (dictionary_name, entry_id, used_by)
GROUP BY ALL
