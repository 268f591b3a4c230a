WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT brand_id, sum(net) AS net, sum(net) FILTER (discount > 0) AS discounted_net,
       sum(net) FILTER (order_status = 3) AS rejected_net,
       count(DISTINCT order_id) FILTER (shipped_date > required_date) AS late_orders
FROM lines LEFT JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
