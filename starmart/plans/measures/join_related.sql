WITH lines AS (
    SELECT *,
           coalesce(quantity, 0)::DECIMAL(20, 0) * coalesce(list_price, 0) AS gross,
           gross * (1 - coalesce(discount, 0)) AS net
    FROM order_items
)
SELECT order_id, line_no, product_name, brand_name, store_name, c.city AS customer_city,
       net::DECIMAL(38, 4) AS net
FROM lines
JOIN products USING (product_id)
JOIN shop_orders o USING (order_id)
JOIN staff USING (staff_id)
LEFT JOIN brands USING (brand_id)
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN shop_customers c USING (customer_id)
WHERE model_year >= 2022 AND is_active
