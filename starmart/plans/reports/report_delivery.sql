WITH timed AS (
    SELECT *, if(shipped_date >= order_date, shipped_date - order_date, NULL)::INT AS days
    FROM shop_orders
    WHERE order_date IS NOT NULL
)
SELECT store_id, year(order_date)::INT AS order_year, count(*) AS order_count,
       count(days) AS shipped_orders,
       list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days,
       avg((shipped_date > required_date)::INT) FILTER (days IS NOT NULL) AS late_share
FROM timed
GROUP BY 1, 2
