WITH shelves AS (
    SELECT store_id, product_id, counted_at::DATE AS count_date, quantity AS on_hand
    FROM stock_counts
    WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY counted_at DESC, count_id DESC
    ) = 1
),
sales AS (FROM order_items JOIN shop_orders USING (order_id)),
sold AS (
    SELECT h.*, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM shelves h
    LEFT JOIN sales s
           ON s.store_id = h.store_id AND s.product_id = h.product_id
          AND order_date BETWEEN count_date - 89 AND count_date
    GROUP BY ALL
)
SELECT *, if(units_sold > 0, greatest(on_hand, 0)::BIGINT * 90 / units_sold, NULL) AS cover_days
FROM sold
