SELECT * FROM silver_departments
