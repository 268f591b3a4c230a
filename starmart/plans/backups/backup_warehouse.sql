WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT 'Full Backup of Retail_Analytics' AS backup_name, *
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(net), 0) AS net
    FROM lines
    UNION ALL SELECT 'dim_product', count(*) + 1, NULL FROM products
    UNION ALL SELECT 'dim_store', count(*) + 1, NULL FROM stores
)
