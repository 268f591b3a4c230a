WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
sums AS (
    SELECT order_date, store_id, (round(sum(net), 2) * 100)::HUGEINT AS cents,
           (sum(gross - net) * 10000)::HUGEINT AS top, (sum(gross) * 10000)::HUGEINT AS bottom
    FROM lines JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT *, (2000 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0) AS tenths FROM sums
)
SELECT strftime(order_date, '%d.%m.%Y') AS order_day, coalesce(store_name, 'Unknown') AS store_name,
       if(cents < 0, '-', '') || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100)
           AS net_sales,
       if(sign(top) <> sign(bottom) AND tenths > 0, '-', '')
           || tenths // 10 || '.' || tenths % 10 || '%' AS discount_rate
FROM rates LEFT JOIN stores USING (store_id)
