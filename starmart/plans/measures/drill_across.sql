WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
facts AS (
    SELECT order_id, order_id AS placed, freight AS charged FROM shop_orders
    UNION ALL BY NAME SELECT order_id, net FROM lines
    UNION ALL BY NAME SELECT order_id, slip_id FROM return_slips
)
SELECT store_id, year(order_date)::INT AS order_year, count(placed) AS order_count,
       sum(charged) AS freight, count(net) AS line_count, sum(net) AS net,
       count(DISTINCT slip_id) AS slip_count
FROM facts LEFT JOIN shop_orders USING (order_id)
GROUP BY ALL
