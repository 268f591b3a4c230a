WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sums AS (
    SELECT order_id, product_id, (coalesce(freight, 0) * 100)::HUGEINT AS cents,
           (greatest(coalesce(sum(net), 0), 0) * 10000)::HUGEINT AS units
    FROM shop_orders LEFT JOIN lines USING (order_id)
    GROUP BY order_id, product_id, freight
),
weights AS (
    SELECT *, if(max(units) OVER (PARTITION BY order_id) = 0, 1, units) AS weight FROM sums
),
parts AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
           (cents * weight % whole + whole) % whole AS remainder,
           (cents * weight - remainder) // whole AS base
    FROM weights
),
turns AS (
    SELECT *, cents - sum(base) OVER (PARTITION BY order_id) AS leftover,
           row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, product_id NULLS LAST)
               AS turn
    FROM parts
)
SELECT order_id, product_id,
       ((base + (turn <= leftover)::INT)::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2) AS freight_share
FROM turns
