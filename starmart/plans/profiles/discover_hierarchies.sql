WITH chosen(table_name, name) AS (
    SELECT 'shop_customers', unnest(['zip_code', 'city', 'state_code'])
    UNION ALL SELECT 'products', unnest(['brand_id', 'category_id', 'model_year'])
    UNION ALL SELECT 'shop_orders', unnest(['staff_id', 'store_id', 'channel'])
),
cells(table_name, id, name, value) AS (
    SELECT 'shop_customers', customer_id, name, value
    FROM (UNPIVOT shop_customers ON zip_code::TEXT, city::TEXT, state_code::TEXT)
    UNION ALL
    SELECT 'products', product_id, name, value
    FROM (UNPIVOT products ON brand_id::TEXT, category_id::TEXT, model_year::TEXT)
    UNION ALL
    SELECT 'shop_orders', order_id, name, value
    FROM (UNPIVOT shop_orders ON staff_id::TEXT, store_id::TEXT, channel::TEXT)
),
pairs AS (
    SELECT table_name, c.name AS child_column, p.name AS parent_column
    FROM chosen c JOIN chosen p USING (table_name)
    WHERE c.name <> p.name
),
together AS (
    SELECT table_name, c.name AS child_column, p.name AS parent_column,
           c.value AS child, p.value AS parent, count(*) AS n
    FROM cells c JOIN cells p USING (table_name, id)
    GROUP BY ALL
),
children AS (
    SELECT table_name, child_column, parent_column, child,
           sum(n) AS total, max(n) AS best, count(*) AS parents
    FROM together
    GROUP BY ALL
)
SELECT table_name, child_column, parent_column, coalesce(sum(total), 0)::BIGINT AS row_count,
       count(child) AS child_values, count(*) FILTER (parents > 1) AS conflicting_values,
       sum(best) / sum(total) AS strength, coalesce(strength >= 0.95, false) AS is_hierarchy
FROM pairs LEFT JOIN children USING (table_name, child_column, parent_column)
GROUP BY table_name, child_column, parent_column
