WITH later_items AS (
    SELECT * FROM order_items ANTI JOIN order_items_revised USING (order_id)
    UNION ALL
    SELECT * FROM order_items_revised
),
orders AS (
    SELECT *, if(store_id IN (SELECT store_id FROM stores), store_id, NULL) AS store,
           if(staff_id IN (SELECT staff_id FROM staff), staff_id, NULL) AS seller,
           if(customer_id IN (SELECT customer_id FROM shop_customers), customer_id, NULL) AS buyer
    FROM (SELECT true AS is_stored, * FROM shop_orders
          UNION ALL
          SELECT false, * FROM shop_orders_later)
),
lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT true AS is_stored, * FROM order_items UNION ALL SELECT false, * FROM later_items)
),
facts AS (
    SELECT 'fact_orders' AS table_name, *, coalesce(freight, 0) AS total,
           (store, seller, buyer) IS DISTINCT FROM (store_id, staff_id, customer_id) AS unmatched
    FROM orders
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, is_stored, order_id, line_no, product_id, quantity,
           list_price, discount, customer_id, store, seller, order_status, order_date,
           required_date, shipped_date, net AS total,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
               AS unmatched
    FROM lines LEFT JOIN orders USING (is_stored, order_id)
),
paired AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS held,
           count(*) FILTER (NOT is_stored) AS wanted
    FROM facts
    GROUP BY ALL
)
SELECT table_name, date_trunc('month', order_date)::DATE AS order_month,
       sum(wanted)::BIGINT AS source_rows, sum(held)::BIGINT AS target_rows,
       sum(total * wanted::INT) AS source_total, sum(total * held::INT) AS target_total,
       sum(greatest(wanted - held, 0))::BIGINT AS only_source,
       sum(greatest(held - wanted, 0))::BIGINT AS only_target,
       sum(if(unmatched, wanted, 0))::BIGINT AS without_member, bool_and(held = wanted) AS balanced
FROM paired
GROUP BY ALL
