WITH dimensions(table_name, target, surrogate) AS (
    VALUES ('products', 'dim_product', 'product_key'), ('stores', 'dim_store', 'store_key'),
           ('staff', 'dim_staff', 'staff_key'), ('shop_customers', 'dim_customer', 'customer_key')
)
SELECT *, 0::BIGINT AS row_count
FROM (
    SELECT target AS table_name, column_name,
           CASE data_type
               WHEN 'INTEGER' THEN 'int'
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type)
           END AS data_type
    FROM information_schema.columns JOIN dimensions USING (table_name)
    UNION ALL SELECT unnest([target, 'fact_sales']), surrogate, 'bigint' FROM dimensions
    UNION ALL VALUES ('dim_date', 'date_key', 'int'), ('dim_date', 'calendar_date', 'date'),
                     ('fact_sales', 'order_id', 'bigint'), ('fact_sales', 'order_date_key', 'int'),
                     ('fact_sales', 'shipped_date_key', 'int'), ('fact_sales', 'quantity', 'int'),
                     ('fact_sales', 'net', 'decimal(38,4)')
)
