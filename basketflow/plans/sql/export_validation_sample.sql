sampled AS (
    SELECT user_id, customer_segment, segment_sort, segment_description
    FROM dim_customers
    ORDER BY md5('42:' || user_id), user_id
    LIMIT 5000
)
SELECT f.order_id, f.user_id, f.order_number, f.order_dow, f.order_day, f.order_hour_of_day, f.order_hour_am_pm,
       f.days_since_prior_order, f.reorder_cycle, f.reorder_tooltip, f.product_id, f.add_to_cart_order, f.reordered,
       s.customer_segment, s.segment_sort, s.segment_description, p.product_name, p.aisle_name, p.department_name
FROM fact f
JOIN sampled s ON f.user_id = s.user_id
JOIN dim_products p ON f.product_id = p.product_id
