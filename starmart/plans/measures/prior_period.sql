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
    SELECT category_id, date_trunc('month', order_date) AS sold_in, net
    FROM lines JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
),
grid AS (
    SELECT category_id,
           unnest((SELECT list(DISTINCT date_trunc('month', calendar_date)::DATE) FROM calendar))
               AS order_month
    FROM (SELECT DISTINCT category_id FROM sales)
),
monthly AS (
    SELECT g.*, coalesce(sum(net), 0) AS net
    FROM grid g
    LEFT JOIN sales s ON s.category_id IS NOT DISTINCT FROM g.category_id AND sold_in = order_month
    GROUP BY ALL
)
SELECT *, lag(net, 1) OVER series AS prior_month_net, lag(net, 12) OVER series AS prior_year_net,
       net - prior_year_net AS year_change,
       year_change::DOUBLE / nullif(prior_year_net, 0) AS year_growth
FROM monthly
WINDOW series AS (PARTITION BY category_id ORDER BY order_month)
