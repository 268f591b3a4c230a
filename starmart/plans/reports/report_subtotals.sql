WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sales AS (
    SELECT *, year(order_date)::INT AS order_year
    FROM lines LEFT JOIN shop_orders USING (order_id) LEFT JOIN stores USING (store_id)
)
SELECT bit_count(grouping(order_year, state_code, store_id))::INT AS total_level,
       order_year, state_code, store_id,
       sum(net) AS net, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count
FROM sales
GROUP BY ROLLUP (order_year, state_code, store_id)
HAVING line_count > 0
