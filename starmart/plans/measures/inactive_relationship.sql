WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
dated AS (
    UNPIVOT (FROM lines JOIN shop_orders USING (order_id))
    ON order_date, required_date, shipped_date
)
SELECT date_trunc('month', value)::DATE AS calendar_month,
       sum(net) FILTER (name = 'order_date') AS ordered_net,
       sum(net) FILTER (name = 'required_date') AS due_net,
       sum(net) FILTER (name = 'shipped_date') AS shipped_net
FROM dated
GROUP BY ALL
