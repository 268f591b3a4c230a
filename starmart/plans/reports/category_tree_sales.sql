WITH RECURSIVE lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sales AS (SELECT category_id AS member, net FROM lines JOIN products USING (product_id)),
branches(category_id, member) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT b.category_id, c.category_id FROM branches b JOIN categories c ON c.parent_id = b.member
)
SELECT category_id, category_name, parent_id,
       count(net) FILTER (member = category_id) AS own_lines,
       coalesce(sum(net) FILTER (member = category_id), 0) AS own_net,
       count(net) AS branch_lines, coalesce(sum(net), 0) AS branch_net
FROM categories JOIN branches USING (category_id) LEFT JOIN sales USING (member)
GROUP BY category_id, category_name, parent_id
UNION ALL
SELECT NULL, NULL, NULL, count(*), sum(net), count(*), sum(net)
FROM lines LEFT JOIN products USING (product_id) ANTI JOIN categories USING (category_id)
HAVING count(*) > 0
