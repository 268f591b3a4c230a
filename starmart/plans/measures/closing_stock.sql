WITH counts AS (
    SELECT *, counted_at::DATE AS count_date FROM stock_counts WHERE quantity IS NOT NULL
),
quarters AS (
    SELECT store_id,
           last_day(unnest(generate_series(date_trunc('quarter', min(count_date)),
                                           (SELECT max(count_date) FROM counts),
                                           INTERVAL 3 MONTH)) + INTERVAL 2 MONTH) AS quarter_end
    FROM counts
    GROUP BY store_id
),
levels AS (
    SELECT *
    FROM quarters JOIN counts USING (store_id)
    WHERE count_date <= quarter_end
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, quarter_end ORDER BY counted_at DESC, count_id DESC
    ) = 1
)
SELECT store_id, quarter_end, count(*) AS product_count,
       count(*) FILTER (quantity <= 0) AS out_of_stock, sum(quantity)::BIGINT AS closing_units,
       sum(quantity::DECIMAL(20, 0) * coalesce(list_price, 0)) AS closing_value
FROM levels LEFT JOIN products USING (product_id)
GROUP BY ALL
