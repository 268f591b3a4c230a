WITH slips AS (
    SELECT DISTINCT slip_id, order_id, product_id, trim(returned_on, ' ') AS day,
           trim(quantity, ' ') AS quantity, trim(refund, ' ') AS refund
    FROM return_slips
),
typed_slips AS (
    SELECT slip_id, order_id, product_id, refund,
           CASE
               WHEN day SIMILAR TO '\d{4}-\d\d-\d\d' AND day NOT LIKE '0000%'
                   THEN try_strptime(day, '%Y-%m-%d')
               WHEN day SIMILAR TO '\d\d\.\d\d\.\d{4}' AND day NOT LIKE '%0000'
                   THEN try_strptime(day, '%d.%m.%Y')
           END::DATE AS return_date,
           CASE WHEN quantity SIMILAR TO '-?\d{1,9}' THEN quantity::INT END AS units
    FROM slips
),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS no FROM products),
c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS no FROM shop_customers),
s AS (SELECT store_id, row_number() OVER (ORDER BY store_id) AS no FROM stores),
sold AS (SELECT DISTINCT order_id, product_id, true AS is_sold FROM order_items)
SELECT slip_id, order_id, coalesce(p.no, -1) AS product_key, coalesce(c.no, -1) AS customer_key,
       coalesce(s.no, -1) AS store_key,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key,
       (return_date - order_date)::INT AS days_to_return, units,
       CASE
           WHEN refund SIMILAR TO '-?\d{1,10}([.,]\d\d?)?'
               THEN replace(refund, ',', '.')::DECIMAL(12, 2)
       END AS refund_amount,
       is_sold IS TRUE AS was_sold
FROM typed_slips
LEFT JOIN sold USING (order_id, product_id)
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN p USING (product_id) LEFT JOIN c USING (customer_id) LEFT JOIN s USING (store_id)
