-- Dimension and opening keys shared by more than one distinct row after trimming.
WITH keyed AS (
    SELECT 'part_opening' AS table_name,
           concat_ws('|', coalesce(trim(ym), ''), coalesce(trim(part_no), ''),
                     coalesce(trim(cm), '')) AS key_text, md5(CAST(p AS VARCHAR)) AS row_hash
    FROM part_opening p
    UNION ALL
    SELECT 'warehouse_opening',
           concat_ws('|', coalesce(trim(ym), ''), coalesce(trim(part_no), ''),
                     coalesce(trim(cm), ''), coalesce(trim(warehouse), '')),
           md5(CAST(w AS VARCHAR))
    FROM warehouse_opening w
    UNION ALL
    SELECT 'part_master', concat_ws('|', coalesce(trim(part_no), ''), coalesce(trim(cm), '')),
           md5(CAST(m AS VARCHAR))
    FROM part_master m
    UNION ALL
    SELECT 'part_catalog', coalesce(trim(part_no), ''), md5(CAST(c AS VARCHAR))
    FROM part_catalog c
    UNION ALL
    SELECT 'part_stock_current',
           concat_ws('|', coalesce(trim(part_no), ''), coalesce(trim(cm), '')),
           md5(CAST(s AS VARCHAR))
    FROM part_stock_current s
    UNION ALL
    SELECT 'models', coalesce(trim(model_code), ''), md5(CAST(x AS VARCHAR)) FROM models x
)
SELECT table_name, key_text, CAST(count(DISTINCT row_hash) AS BIGINT) AS rows
FROM keyed GROUP BY table_name, key_text HAVING count(DISTINCT row_hash) > 1
