WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT year(order_date)::INT AS order_year, store_id,
       sum(net)::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
       sum(net)::DOUBLE / nullif(sum(quantity), 0) AS net_per_unit,
       sum(gross - net)::DOUBLE / nullif(sum(gross), 0) AS discount_rate,
       sum(net)::DOUBLE / nullif(sum(sum(net)) OVER (PARTITION BY order_year), 0) AS year_share
FROM lines LEFT JOIN shop_orders USING (order_id)
GROUP BY order_year, store_id
