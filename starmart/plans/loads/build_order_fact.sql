WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
order_totals AS (SELECT order_id, count(*) AS line_count, sum(net) AS net FROM lines GROUP BY ALL),
places AS (
    SELECT order_id, row_number() OVER history AS customer_order_no,
           (order_date - lag(order_date) OVER history)::INT AS days_since_previous
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT order_id, coalesce(line_count, 0) AS line_count, coalesce(net, 0) AS net,
       coalesce(net, 0) + coalesce(freight, 0) AS order_total,
       if(shipped_date < required_date, 0, shipped_date - required_date)::INT AS days_late,
       customer_order_no, days_since_previous
FROM shop_orders LEFT JOIN order_totals USING (order_id) LEFT JOIN places USING (order_id)
