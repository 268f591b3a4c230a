WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
customers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0) AS net
    FROM shop_orders LEFT JOIN lines USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       1 + (5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT
           AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT
           AS monetary_score
FROM customers
