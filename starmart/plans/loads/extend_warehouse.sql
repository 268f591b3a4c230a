WITH slips AS (
    SELECT DISTINCT slip_id, order_id, product_id, trim(returned_on, ' ') AS day,
           trim(quantity, ' ') AS quantity, trim(refund, ' ') AS refund
    FROM return_slips
),
typed_slips AS (
    SELECT slip_id, order_id, product_id, refund,
           CASE
               WHEN day SIMILAR TO '\d{4}-\d\d-\d\d' AND day NOT LIKE '0000%'
                   THEN try_strptime(day, '%Y-%m-%d')
               WHEN day SIMILAR TO '\d\d\.\d\d\.\d{4}' AND day NOT LIKE '%0000'
                   THEN try_strptime(day, '%d.%m.%Y')
           END::DATE AS return_date,
           CASE WHEN quantity SIMILAR TO '-?\d{1,9}' THEN quantity::INT END AS units
    FROM slips
),
lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
),
counts AS (SELECT *, counted_at::DATE AS count_date FROM stock_counts WHERE quantity IS NOT NULL),
month_ends AS (
    SELECT store_id, product_id,
           last_day(unnest(generate_series(date_trunc('month', min(count_date)),
                                           (SELECT max(count_date) FROM counts),
                                           INTERVAL 1 MONTH))) AS day
    FROM counts
    GROUP BY store_id, product_id
),
facts AS (
    SELECT order_date AS day, store_id, product_id, quantity AS sold, net
    FROM lines LEFT JOIN shop_orders USING (order_id)
    UNION ALL BY NAME
    SELECT return_date AS day, store_id, product_id, units AS returned
    FROM typed_slips LEFT JOIN shop_orders USING (order_id)
    UNION ALL BY NAME
    SELECT day, store_id, product_id, arg_max(quantity, (counted_at, count_id)) AS in_stock
    FROM month_ends JOIN counts USING (store_id, product_id)
    WHERE count_date <= day
    GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS calendar_month, stores.store_id, category_id,
       coalesce(sum(sold), 0)::BIGINT AS sold_units, coalesce(sum(net), 0) AS net,
       coalesce(sum(returned), 0)::BIGINT AS returned_units,
       coalesce(sum(in_stock), 0)::BIGINT AS closing_units
FROM facts
LEFT JOIN stores ON facts.store_id = stores.store_id
LEFT JOIN products USING (product_id)
GROUP BY ALL
