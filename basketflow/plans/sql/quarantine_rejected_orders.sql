SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN user_id IS NULL THEN 'null_user_id'
            ELSE 'not_prior' END AS reject_reason
FROM shop_orders
WHERE NOT (eval_set IS NOT NULL AND eval_set = 'prior' AND order_id IS NOT NULL AND user_id IS NOT NULL)
