SELECT product_id, product_name, aisle_id, department_id,
       CASE WHEN product_id IS NULL THEN 'null_product_id'
            WHEN product_name IS NULL THEN 'null_product_name'
            WHEN aisle_id IS NULL THEN 'null_aisle_id'
            ELSE 'null_department_id' END AS reject_reason
FROM products
WHERE product_id IS NULL OR product_name IS NULL OR aisle_id IS NULL OR department_id IS NULL
