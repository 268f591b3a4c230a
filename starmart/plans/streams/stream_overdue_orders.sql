WITH deadlines AS (
    SELECT order_id, min(event_at) FILTER (order_status = 1) AS placed_at,
           placed_at + INTERVAL 72 HOUR AS due_at,
           min(event_at) FILTER (order_status IN (3, 4)) AS closed_at
    FROM order_feed
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT *
FROM deadlines
WHERE (closed_at IS NULL OR closed_at > due_at) AND due_at < (SELECT max(event_at) FROM order_feed)
