WITH placed AS (
    SELECT *
    FROM order_feed
    WHERE order_id IS NOT NULL AND order_status = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_at, message_id) = 1
)
SELECT date_trunc('hour', event_at) AS hour_start, store_id, store_name, count(*) AS order_count,
       coalesce(sum(amount), 0) AS amount
FROM placed LEFT JOIN stores USING (store_id)
GROUP BY ALL
