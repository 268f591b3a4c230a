SELECT order_id,
       min(event_at) FILTER (order_status = 1) AS placed_at,
       min(event_at) FILTER (order_status = 2) AS started_at,
       min(event_at) FILTER (order_status = 3) AS rejected_at,
       min(event_at) FILTER (order_status = 4) AS shipped_at,
       last(order_status ORDER BY event_at, order_status) AS current_status,
       count(DISTINCT message_id) AS message_count
FROM order_feed
WHERE order_id IS NOT NULL AND order_status BETWEEN 1 AND 4
GROUP BY order_id
