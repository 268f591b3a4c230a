SELECT store_id, product_id, counted_at::DATE AS count_date, count_id, counted_at, quantity,
       count(*) OVER shelf_day - 1 AS dropped_rows
FROM stock_counts
WINDOW shelf_day AS (PARTITION BY store_id, product_id, counted_at::DATE)
QUALIFY row_number() OVER (shelf_day ORDER BY counted_at DESC, count_id DESC) = 1
