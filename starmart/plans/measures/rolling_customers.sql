WITH taken AS (FROM shop_orders WHERE order_date IS NOT NULL),
grid AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                   FROM taken))::DATE AS calendar_date
    FROM (SELECT DISTINCT store_id FROM taken)
)
SELECT g.*, count(order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM grid g
LEFT JOIN taken t
       ON t.store_id IS NOT DISTINCT FROM g.store_id
      AND order_date BETWEEN calendar_date - 89 AND calendar_date
GROUP BY ALL
