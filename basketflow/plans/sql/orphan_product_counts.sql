SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_aisles a WHERE a.aisle_id = p.aisle_id)) AS invalid_aisles,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_departments d WHERE d.department_id = p.department_id)) AS invalid_departments
FROM silver_products p
