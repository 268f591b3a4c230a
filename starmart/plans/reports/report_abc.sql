WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sold AS (SELECT product_id, sum(net) AS net FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_position, sum(net) OVER best_first AS so_far,
           sum(net) OVER () AS whole
    FROM sold
    WHERE net > 0
    WINDOW best_first AS (ORDER BY net DESC, product_id)
)
SELECT product_id, net, sales_position, so_far::DOUBLE / whole AS cumulative_share,
       CASE
           WHEN (so_far - net) * 100 < whole * 80 THEN 'A'
           WHEN (so_far - net) * 100 < whole * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
