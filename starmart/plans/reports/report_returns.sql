WITH sales AS (
    SELECT order_id, product_id, sum(quantity) AS sold FROM order_items GROUP BY ALL
),
claims AS (
    SELECT order_id, product_id, sum(quantity::INT) AS claimed
    FROM (SELECT DISTINCT * FROM return_slips)
    WHERE trim(quantity, ' ') SIMILAR TO '\d{1,9}'
    GROUP BY ALL
),
matched AS (
    SELECT product_id, greatest(coalesce(sold, 0), 0) AS sold, coalesce(claimed, 0) AS claimed
    FROM sales FULL JOIN claims USING (order_id, product_id)
)
SELECT product_id, sum(sold)::BIGINT AS sold_units,
       sum(least(sold, claimed))::BIGINT AS returned_units,
       sum(claimed)::BIGINT - returned_units AS excess_units,
       returned_units / nullif(sold_units, 0) AS return_rate
FROM matched
WHERE product_id IS NOT NULL
GROUP BY product_id
