WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT brand_id, category_id,
       sum(net) FILTER (year(order_date) = 2021) AS net_2021,
       sum(net) FILTER (year(order_date) = 2022) AS net_2022,
       sum(net) FILTER (year(order_date) = 2023) AS net_2023,
       sum(net) FILTER (year(order_date) = 2024) AS net_2024,
       sum(net) AS net_total
FROM lines LEFT JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
