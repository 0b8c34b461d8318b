SELECT order_id, product_id, add_to_cart_order, reordered,
       CASE WHEN order_id IS NULL THEN 'null_order_id' ELSE 'null_product_id' END AS reject_reason
FROM order_lines
WHERE order_id IS NULL OR product_id IS NULL
