WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
       isoyear(required_date)::INT AS required_iso_year, year(shipped_date)::INT AS shipped_year,
       isodow(shipped_date) >= 6 AS shipped_on_weekend, count(*) AS line_count, sum(net) AS net
FROM lines LEFT JOIN shop_orders USING (order_id)
GROUP BY ALL
