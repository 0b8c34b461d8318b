SELECT user_id
FROM dim_customers
ORDER BY md5('42:' || user_id), user_id
LIMIT 5000
