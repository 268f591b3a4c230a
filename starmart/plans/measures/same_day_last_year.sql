WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
daily AS (
    SELECT product_id, order_date, sum(net) AS net,
           (order_date - INTERVAL 1 YEAR)::DATE AS same_date, order_date - 364 AS same_weekday,
           (SELECT year(min(order_date)) FROM shop_orders) AS first_year
    FROM lines JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY product_id, order_date
)
SELECT d.product_id, d.order_date, d.net,
       if(year(d.same_date) < d.first_year, NULL, coalesce(a.net, 0)) AS same_date_net,
       if(year(d.same_weekday) < d.first_year, NULL, coalesce(b.net, 0)) AS same_weekday_net
FROM daily d
LEFT JOIN daily a
       ON a.product_id IS NOT DISTINCT FROM d.product_id AND a.order_date = d.same_date
LEFT JOIN daily b
       ON b.product_id IS NOT DISTINCT FROM d.product_id AND b.order_date = d.same_weekday
