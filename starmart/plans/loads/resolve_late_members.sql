WITH late AS (
    SELECT customer_id, count(*) AS order_count
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
earliest AS (
    SELECT *
    FROM customer_updates
    WHERE change_kind <> 'D'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, update_id) = 1
)
SELECT customer_id,
       (SELECT count(*) FROM shop_customers) + row_number() OVER (ORDER BY customer_id)
           AS customer_key,
       order_count, update_id IS NOT NULL AS resolved, city, state_code
FROM late LEFT JOIN earliest USING (customer_id)
