WITH counts AS (
    SELECT *, counted_at::DATE AS count_date FROM stock_counts WHERE quantity IS NOT NULL
),
months AS (
    SELECT store_id, product_id,
           last_day(unnest(generate_series(date_trunc('month', min(count_date)),
                                           (SELECT max(count_date) FROM counts),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM counts
    GROUP BY store_id, product_id
)
SELECT store_id, product_id, month_end, quantity, (month_end - count_date)::INT AS age_days
FROM months JOIN counts USING (store_id, product_id)
WHERE count_date <= month_end
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, month_end ORDER BY counted_at DESC, count_id DESC
) = 1
