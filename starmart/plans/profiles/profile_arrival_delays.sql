WITH logs(table_name, id, happened, arrived) AS (
    SELECT DISTINCT 'customer_updates', update_id, changed_at, received_at FROM customer_updates
    UNION ALL
    SELECT 'shop_orders', order_id, order_date::TIMESTAMP, recorded_at FROM shop_orders
    UNION ALL
    SELECT DISTINCT 'stock_counts', count_id, counted_at, max(counted_at) OVER (ORDER BY count_id)
    FROM stock_counts
    UNION ALL
    SELECT DISTINCT 'order_feed', message_id, event_at, received_at FROM order_feed
),
delays AS (
    SELECT *, floor((epoch_us(arrived) - epoch_us(happened)) / 1000000)::BIGINT AS seconds,
           date_diff('month', happened::DATE, arrived::DATE)::INT AS months
    FROM logs
)
SELECT table_name, count(happened) AS row_count, count(id) - count(happened) AS undated_rows,
       quantile_disc(seconds, 0.50) AS p50_seconds, quantile_disc(seconds, 0.95) AS p95_seconds,
       quantile_disc(seconds, 0.99) AS p99_seconds, max(seconds) AS max_seconds,
       count(*) FILTER (arrived::DATE > happened::DATE) AS later_day_rows,
       count(*) FILTER (months > 0) AS later_month_rows, max(months) AS reload_months
FROM unnest(['customer_updates', 'shop_orders', 'stock_counts', 'order_feed']) AS listed(table_name)
LEFT JOIN delays USING (table_name)
GROUP BY table_name
