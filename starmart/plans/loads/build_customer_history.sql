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
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT
           AS version_no,
       city, state_code, changed_at AS valid_from, ends AS valid_to, ends IS NULL AS is_current
FROM periods
WHERE is_open
