WITH sold AS (
    SELECT grouping(store_id) = 1 AS is_overall, store_id, product_id,
           sum(coalesce(quantity, 0))::BIGINT AS units
    FROM order_items LEFT JOIN shop_orders USING (order_id)
    GROUP BY GROUPING SETS ((store_id, product_id), (product_id))
),
shares AS (
    SELECT *, units / nullif(sum(units) OVER (PARTITION BY is_overall, store_id), 0) AS unit_share
    FROM sold
)
SELECT is_overall, store_id, product_id, product_name, units,
       rank() OVER (PARTITION BY is_overall, store_id ORDER BY units DESC)::INT AS sales_rank,
       unit_share
FROM shares LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL
QUALIFY sales_rank <= 10
