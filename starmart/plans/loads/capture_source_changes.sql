WITH compared AS (
    SELECT 'products' AS table_name, product_id AS row_id,
           o.product_id IS NULL AS is_new, n.product_id IS NULL AS is_gone,
           concat_ws(',',
               if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
               if(o.brand_id IS DISTINCT FROM n.brand_id, 'brand_id', NULL),
               if(o.category_id IS DISTINCT FROM n.category_id, 'category_id', NULL),
               if(o.model_year IS DISTINCT FROM n.model_year, 'model_year', NULL),
               if(o.list_price IS DISTINCT FROM n.list_price, 'list_price', NULL),
               if(o.weight_kg IS DISTINCT FROM n.weight_kg, 'weight_kg', NULL),
               if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL),
               if(o.description IS DISTINCT FROM n.description, 'description', NULL)
           ) AS differing
    FROM products o FULL JOIN products_later n USING (product_id)
    UNION ALL
    SELECT 'shop_orders', order_id, o.order_id IS NULL, n.order_id IS NULL,
           concat_ws(',',
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.store_id IS DISTINCT FROM n.store_id, 'store_id', NULL),
               if(o.staff_id IS DISTINCT FROM n.staff_id, 'staff_id', NULL),
               if(o.order_status IS DISTINCT FROM n.order_status, 'order_status', NULL),
               if(o.channel IS DISTINCT FROM n.channel, 'channel', NULL),
               if(o.payment_method IS DISTINCT FROM n.payment_method, 'payment_method', NULL),
               if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
               if(o.required_date IS DISTINCT FROM n.required_date, 'required_date', NULL),
               if(o.shipped_date IS DISTINCT FROM n.shipped_date, 'shipped_date', NULL),
               if(o.freight IS DISTINCT FROM n.freight, 'freight', NULL),
               if(o.recorded_at IS DISTINCT FROM n.recorded_at, 'recorded_at', NULL)
           )
    FROM shop_orders o FULL JOIN shop_orders_later n USING (order_id)
)
SELECT table_name, row_id,
       CASE WHEN is_new THEN 'I' WHEN is_gone THEN 'D' ELSE 'U' END AS change_kind,
       if(change_kind = 'U', differing, NULL) AS changed_columns
FROM compared
WHERE is_new OR is_gone OR differing <> ''
