WITH later_items AS (
    SELECT * FROM order_items ANTI JOIN order_items_revised USING (order_id)
    UNION ALL
    SELECT * FROM order_items_revised
),
sides AS (
    SELECT true AS is_stored, * FROM order_items LEFT JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT false, * FROM later_items LEFT JOIN shop_orders_later USING (order_id)
),
stale AS (
    SELECT product_id FROM products o FULL JOIN products_later n USING (product_id)
    WHERE (o.product_id, o.brand_id, o.category_id)
          IS DISTINCT FROM (n.product_id, n.brand_id, n.category_id)
),
lines AS (
    SELECT is_stored, product_id IN (FROM stale) AS is_stale, order_id, line_no, quantity,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net,
           if(product_id IN (SELECT product_id FROM products), product_id, NULL) AS product,
           if(customer_id IN (SELECT customer_id FROM shop_customers), customer_id, NULL) AS buyer,
           if(store_id IN (SELECT store_id FROM stores), store_id, NULL) AS store,
           if(staff_id IN (SELECT staff_id FROM staff), staff_id, NULL) AS seller,
           order_status, order_date, required_date, shipped_date
    FROM sides
),
paired AS (
    SELECT * EXCLUDE (is_stored, is_stale), count(*) FILTER (is_stored) AS held,
           count(*) FILTER (NOT is_stored) AS wanted,
           count(*) FILTER (is_stale AND NOT is_stored) AS stale_rows
    FROM lines
    GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(held)::BIGINT AS stored_rows, sum(wanted)::BIGINT AS source_rows,
       sum(greatest(held - wanted, 0))::BIGINT AS only_stored,
       sum(greatest(wanted - held, 0))::BIGINT AS only_source,
       sum(net * (wanted - held)::INT) AS net_change, bool_or(held <> wanted) AS needs_reload,
       sum(stale_rows)::BIGINT AS stale_product_rows
FROM paired
GROUP BY 1
