-- Supplier short name per division and supplier code over every catalog supplier entry.
WITH s AS (
    SELECT trim(e.division) AS division, trim(e.supplier_code) AS supplier_code,
           trim(e.supplier_name) AS supplier_name
    FROM (SELECT unnest(suppliers) AS e FROM part_catalog)
)
SELECT division, supplier_code, min(supplier_name) AS supplier_name
FROM s WHERE supplier_code <> ''
GROUP BY division, supplier_code
