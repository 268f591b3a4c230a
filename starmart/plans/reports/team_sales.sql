WITH RECURSIVE lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sold AS (
    SELECT staff_id, sum(net) AS net
    FROM lines JOIN shop_orders USING (order_id)
    WHERE year(order_date) = 2024
    GROUP BY ALL
),
teams(head, staff_id) AS (
    SELECT staff_id, staff_id FROM staff
    UNION
    SELECT head, s.staff_id FROM teams t JOIN staff s ON s.manager_id = t.staff_id
)
SELECT head AS staff_id, coalesce(sum(net) FILTER (staff_id = head), 0) AS own_net,
       count(*) AS team_size, coalesce(sum(net), 0) AS team_net,
       coalesce(sum(yearly_target), 0) AS team_target,
       team_net::DOUBLE / nullif(team_target, 0) AS attainment
FROM teams JOIN staff USING (staff_id) LEFT JOIN sold USING (staff_id)
GROUP BY head
