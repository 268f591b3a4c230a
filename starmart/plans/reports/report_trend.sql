WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
calendar AS (
    SELECT unnest(generate_series(make_date(year(min(order_date)), 1, 1),
                                  make_date(year(max(order_date)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM shop_orders
),
sales AS (
    SELECT brand_id, date_trunc('week', order_date) AS sold_in, net
    FROM lines JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
),
grid AS (
    SELECT brand_id,
           unnest((SELECT list(DISTINCT date_trunc('week', calendar_date)::DATE) FROM calendar))
               AS week_start
    FROM (SELECT DISTINCT brand_id FROM sales)
)
SELECT g.*, count(net) AS line_count, coalesce(sum(net), 0) AS net, avg(net)::DOUBLE AS avg_line_net
FROM grid g LEFT JOIN sales s ON s.brand_id IS NOT DISTINCT FROM g.brand_id AND sold_in = week_start
GROUP BY ALL
