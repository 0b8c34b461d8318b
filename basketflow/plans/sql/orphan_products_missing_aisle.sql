SELECT product_id, product_name, aisle_id
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_aisles a WHERE a.aisle_id = p.aisle_id)
