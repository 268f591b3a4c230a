SELECT order_id, line_no, product_id, quantity, list_price, discount, line_note FROM order_items
