WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS place FROM products),
c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS place FROM shop_customers),
s AS (SELECT store_id, row_number() OVER (ORDER BY store_id) AS place FROM stores),
e AS (SELECT staff_id, row_number() OVER (ORDER BY staff_id) AS place FROM staff)
SELECT order_id, line_no,
       coalesce(p.place, -1) AS product_key, coalesce(c.place, -1) AS customer_key,
       coalesce(s.place, -1) AS store_key, coalesce(e.place, -1) AS staff_key,
       coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS order_date_key,
       coalesce(strftime(shipped_date, '%Y%m%d')::INT, -1) AS shipped_date_key,
       quantity, gross::DECIMAL(38, 4) AS gross, (gross - net)::DECIMAL(38, 4) AS discount_amount,
       net::DECIMAL(38, 4) AS net, (shipped_date - order_date)::INT AS days_to_ship
FROM lines
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN p USING (product_id)
LEFT JOIN c USING (customer_id)
LEFT JOIN s USING (store_id)
LEFT JOIN e USING (staff_id)
