WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sales AS (SELECT * FROM lines JOIN shop_orders USING (order_id) WHERE order_status = 4),
members(dimension_name, member_count) AS (
    SELECT 'Product', count(*) FROM products
    UNION ALL SELECT 'Store', count(*) FROM stores
    UNION ALL SELECT 'Customer', count(*) FROM shop_customers
),
links(dimension_name, member, net) AS (
    SELECT 'Product', d.product_id, net FROM sales LEFT JOIN products d USING (product_id)
    UNION ALL
    SELECT 'Store', d.store_id, net FROM sales LEFT JOIN stores d USING (store_id)
    UNION ALL
    SELECT 'Customer', d.customer_id, net FROM sales LEFT JOIN shop_customers d USING (customer_id)
)
SELECT dimension_name, member_count, count(DISTINCT member) AS used_members,
       count(member) AS matched_rows, count(net) - count(member) AS unmatched_rows,
       coalesce(sum(net) FILTER (member IS NOT NULL), 0) AS matched_net
FROM members LEFT JOIN links USING (dimension_name)
GROUP BY ALL
