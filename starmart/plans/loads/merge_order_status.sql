WITH latest AS (
    SELECT order_id, order_status AS reported, event_at
    FROM order_feed
    WHERE order_id IS NOT NULL AND order_status BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC, order_status DESC) = 1
),
merged AS (
    SELECT *,
           CASE
               WHEN o.order_id IS NULL THEN 'inserted'
               WHEN order_status IS NULL AND reported IS NOT NULL THEN 'updated'
               WHEN order_status IN (1, 2) AND reported > order_status THEN 'updated'
               ELSE 'kept'
           END AS outcome
    FROM shop_orders o FULL JOIN latest USING (order_id)
)
SELECT order_id, if(outcome = 'kept', order_status, reported) AS order_status,
       CASE WHEN outcome = 'kept' THEN shipped_date WHEN reported = 4 THEN event_at::DATE END
           AS shipped_date,
       outcome
FROM merged
