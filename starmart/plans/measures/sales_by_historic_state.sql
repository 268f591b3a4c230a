WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
located AS (
    SELECT order_id, year(order_date)::INT AS order_year,
           if(u.update_id IS NULL, c.state_code, u.state_code) AS state_code
    FROM shop_orders o
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN (FROM customer_updates WHERE change_kind <> 'D') u
           ON u.customer_id = o.customer_id AND u.changed_at <= o.order_date
    WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT order_year, state_code, sum(net) AS net, count(DISTINCT order_id) AS order_count
FROM lines JOIN located USING (order_id)
GROUP BY ALL
