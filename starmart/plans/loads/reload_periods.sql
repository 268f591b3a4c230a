WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count, sum(net) AS net
FROM lines JOIN shop_orders USING (order_id)
WHERE order_month <> '2021-01-01'
  AND (recorded_at < '2024-10-15' OR order_month BETWEEN '2024-10-01' AND '2024-12-01')
GROUP BY ALL
