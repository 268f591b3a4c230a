WITH changes AS (
    SELECT customer_id, changed_at, change_kind <> 'D' AS is_open, city, state_code
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT customer_id, NULL, true, city, state_code FROM shop_customers
),
effective AS (
    SELECT *
    FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT (is_open AND lag(is_open, 1, false) OVER history
                 AND city IS NOT DISTINCT FROM lag(city) OVER history
                 AND state_code IS NOT DISTINCT FROM lag(state_code) OVER history)
),
periods AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS ends
    FROM effective
),
versions AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, changed_at NULLS FIRST) AS version_key,
           row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT
               AS version_no
    FROM periods
    WHERE is_open
),
lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT order_id, line_no, o.customer_id, coalesce(version_key, -1) AS customer_version_key,
       version_no, state_code, net::DECIMAL(38, 4) AS net
FROM lines
LEFT JOIN shop_orders o USING (order_id)
LEFT JOIN versions v
    ON v.customer_id = o.customer_id
    AND order_date >= coalesce(changed_at, '-infinity') AND order_date < coalesce(ends, 'infinity')
