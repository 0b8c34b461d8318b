names AS (
    SELECT DISTINCT 'aisles' AS catalogue, aisle AS raw_name FROM silver_aisles
    UNION ALL SELECT DISTINCT 'departments', department FROM silver_departments
    UNION ALL SELECT DISTINCT 'products', product_name FROM silver_products
),
normed AS (
    SELECT catalogue, raw_name,
           regexp_replace(raw_name, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g') AS trimmed,
           translate(lower(regexp_replace(raw_name, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')), 'ς', 'σ') AS norm
    FROM names
),
shared AS (SELECT catalogue, norm, count(*) AS variants FROM normed GROUP BY catalogue, norm)
SELECT n.catalogue, n.raw_name, n.norm
FROM normed n JOIN shared s ON n.catalogue = s.catalogue AND n.norm = s.norm
WHERE n.raw_name <> n.trimmed OR s.variants > 1
