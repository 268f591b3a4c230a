WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT year(order_date)::INT AS order_year, state_code, category_name, sum(net) AS net,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM lines
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
GROUP BY ALL
