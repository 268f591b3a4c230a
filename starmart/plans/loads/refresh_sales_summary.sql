WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT order_date, store_id, count(*) AS line_count, sum(net) AS net,
       count(DISTINCT customer_id) AS customer_count, max(recorded_at) >= '2024-12-01' AS refreshed
FROM lines JOIN shop_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
