WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
