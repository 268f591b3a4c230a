WITH cells(table_name, column_name, value) AS (
    SELECT 'shop_customers', * FROM (UNPIVOT (SELECT phone, zip_code FROM shop_customers) ON *)
    UNION ALL
    SELECT 'return_slips', *
    FROM (UNPIVOT (SELECT returned_on, quantity, refund FROM return_slips) ON *)
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share,
       min(value) AS example
FROM cells
GROUP BY 1, 2, 3
