WITH checked AS (
    SELECT order_id, line_no, product_id, quantity, i.list_price, discount,
           concat_ws(',',
                     if(o.order_id IS NOT NULL, NULL, 'order'),
                     if(p.product_id IS NOT NULL, NULL, 'product'),
                     if(quantity > 0, NULL, 'quantity'),
                     if(i.list_price > 0, NULL, 'price'),
                     if(discount < 0 OR discount > 1, 'discount', NULL)) AS broken
    FROM order_items i
    LEFT JOIN shop_orders o USING (order_id)
    LEFT JOIN products p USING (product_id)
)
SELECT * EXCLUDE (broken), broken = '' AS accepted, nullif(broken, '') AS broken_rules FROM checked
