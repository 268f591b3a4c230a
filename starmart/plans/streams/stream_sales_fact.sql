WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT date_trunc('month', order_date)::DATE AS order_month, category_id, count(*) AS line_count,
       sum(coalesce(quantity, 0))::BIGINT AS units, sum(net) AS net
FROM lines LEFT JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
