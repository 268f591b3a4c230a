WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT year(order_date)::INT AS order_year, category_id, sum(net) AS net, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       avg(quantity) AS avg_quantity, min(l.list_price) AS min_price, max(l.list_price) AS max_price
FROM lines l JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
WHERE order_status = 4
GROUP BY ALL
