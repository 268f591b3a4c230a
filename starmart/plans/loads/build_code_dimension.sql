WITH codes AS (
    SELECT CASE order_status
               WHEN 1 THEN 'placed'
               WHEN 2 THEN 'in progress'
               WHEN 3 THEN 'rejected'
               WHEN 4 THEN 'shipped'
               ELSE 'unknown'
           END AS status_name,
           coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS payment_method,
           count(*) AS order_count
    FROM shop_orders
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY status_name, channel, payment_method) AS code_key, * FROM codes
UNION ALL SELECT -1, 'Unknown', 'Unknown', 'Unknown', 0
