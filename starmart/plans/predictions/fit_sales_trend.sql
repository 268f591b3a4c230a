WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
monthly AS (
    SELECT product_id, year(order_date) * 12 + month(order_date) AS month_no, sum(net) AS net
    FROM lines JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT product_id, min(month_no) AS first_month,
           unnest(generate_series(min(month_no), (SELECT max(month_no) FROM monthly))) AS month_no
    FROM monthly
    GROUP BY product_id
),
points AS (
    SELECT product_id, month_no - first_month AS x, coalesce(net, 0) AS y
    FROM grid LEFT JOIN monthly USING (product_id, month_no)
)
SELECT product_id, count(*)::INT AS month_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY product_id
HAVING month_count >= 3
