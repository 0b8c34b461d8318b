SELECT * FROM silver_aisles
