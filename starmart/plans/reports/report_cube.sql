WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sales AS (
    SELECT order_id, year(order_date)::INT AS order_year, channel, brand_id, net
    FROM lines LEFT JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
)
SELECT grouping(order_year, channel, brand_id)::INT AS total_level, order_year, channel, brand_id,
       sum(net) AS net, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM sales
GROUP BY CUBE (order_year, channel, brand_id)
HAVING line_count > 0
