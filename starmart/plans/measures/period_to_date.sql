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
sales AS (FROM lines JOIN shop_orders USING (order_id) WHERE order_date IS NOT NULL),
grid AS (
    SELECT store_id, unnest((SELECT list(calendar_date) FROM calendar)) AS calendar_date
    FROM (SELECT DISTINCT store_id FROM sales)
),
daily AS (
    SELECT g.*, coalesce(sum(net), 0) AS net
    FROM grid g
    LEFT JOIN sales s ON s.store_id IS NOT DISTINCT FROM g.store_id AND order_date = calendar_date
    GROUP BY ALL
)
SELECT *, sum(net) OVER months AS month_to_date, sum(net) OVER quarters AS quarter_to_date,
       sum(net) OVER years AS year_to_date
FROM daily
WINDOW months AS (PARTITION BY store_id, date_trunc('month', calendar_date) ORDER BY calendar_date),
       quarters AS (PARTITION BY store_id, date_trunc('quarter', calendar_date)
                    ORDER BY calendar_date),
       years AS (PARTITION BY store_id, year(calendar_date) ORDER BY calendar_date)
