WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
order_totals AS (SELECT order_id, count(*) AS line_count, sum(net) AS net FROM lines GROUP BY ALL),
taken AS (
    FROM shop_orders LEFT JOIN order_totals USING (order_id)
    WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 3
),
grid AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                   FROM taken))::DATE AS calendar_date
    FROM (SELECT DISTINCT store_id FROM taken)
)
SELECT g.*, count(order_id) AS open_orders,
       count(*) FILTER (required_date < calendar_date) AS overdue_orders,
       coalesce(sum(net), 0) AS open_net
FROM grid g
LEFT JOIN taken t
       ON t.store_id IS NOT DISTINCT FROM g.store_id
      AND order_date <= calendar_date AND calendar_date < coalesce(shipped_date, 'infinity')
GROUP BY ALL
