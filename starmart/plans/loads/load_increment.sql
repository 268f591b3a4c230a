WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT CASE WHEN recorded_at < '2024-01-01' THEN 1 WHEN recorded_at < '2024-07-01' THEN 2 ELSE 3 END
           AS load_no,
       date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(net) AS net
FROM lines JOIN shop_orders USING (order_id)
GROUP BY ALL
