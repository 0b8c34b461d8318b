SELECT order_id, user_id, 'order_number' AS field, raw_order_number AS raw_value FROM parsed_orders
WHERE raw_order_number IS NOT NULL AND (order_number IS NULL OR order_number < 1)
UNION ALL
SELECT order_id, user_id, 'order_dow', order_dow FROM parsed_orders
WHERE order_dow IS NOT NULL AND (dow_number IS NULL OR dow_number NOT BETWEEN 0 AND 6)
UNION ALL
SELECT order_id, user_id, 'order_hour_of_day', raw_order_hour_of_day FROM parsed_orders
WHERE raw_order_hour_of_day IS NOT NULL AND (order_hour_of_day IS NULL OR order_hour_of_day NOT BETWEEN 0 AND 23)
UNION ALL
SELECT order_id, user_id, 'days_since_prior_order', raw_days_since_prior_order FROM parsed_orders
WHERE raw_days_since_prior_order IS NOT NULL AND (days_since_prior_order IS NULL OR days_since_prior_order NOT BETWEEN 0 AND 30)
