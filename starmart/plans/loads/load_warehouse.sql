WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
resolved AS (
    SELECT order_id
    FROM shop_orders
    WHERE customer_id IN (SELECT customer_id FROM shop_customers)
      AND store_id IN (SELECT store_id FROM stores)
      AND staff_id IN (SELECT staff_id FROM staff)
)
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       count(*) FILTER (r.order_id IS NULL OR p.product_id IS NULL) AS unknown_rows,
       coalesce(sum(net), 0) AS amount
FROM lines LEFT JOIN resolved r USING (order_id) LEFT JOIN products p USING (product_id)
UNION ALL
SELECT 'fact_orders', count(*), count(*) - count(r.order_id),
       coalesce(sum(freight), 0)::DECIMAL(38, 4)
FROM shop_orders LEFT JOIN resolved r USING (order_id)
UNION ALL SELECT 'dim_customer', count(*) + 1, 1, NULL FROM shop_customers
UNION ALL SELECT 'dim_product', count(*) + 1, 1, NULL FROM products
UNION ALL SELECT 'dim_store', count(*) + 1, 1, NULL FROM stores
UNION ALL SELECT 'dim_staff', count(*) + 1, 1, NULL FROM staff
