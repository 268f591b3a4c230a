WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
pieces AS (
    SELECT product_id, lower(trim(unnest(string_split(tags, ';')), ' ')) AS tag FROM products
),
tagged AS (SELECT DISTINCT * FROM pieces WHERE tag <> '')
SELECT false AS is_total, tag, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(net) AS net
FROM lines LEFT JOIN tagged USING (product_id)
GROUP BY tag
UNION ALL SELECT true, NULL, count(*), count(DISTINCT order_id), sum(net) FROM lines
