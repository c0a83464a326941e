-- Rows of every extract, those of the run of 2026-03-20, and the latest day among them.
WITH states AS (
    SELECT 'part_opening' AS table_name, trim(ym) = '202603' AS of_run, CAST(NULL AS DATE) AS day FROM part_opening
    UNION ALL
    SELECT 'warehouse_opening' AS table_name, trim(ym) = '202603', CAST(NULL AS DATE) FROM warehouse_opening
    UNION ALL
    SELECT 'warehouse_reject_opening' AS table_name, trim(ym) = '202603', CAST(NULL AS DATE) FROM warehouse_reject_opening
    UNION ALL
    SELECT 'receipts' AS table_name, NULL, CASE WHEN regexp_full_match(trim(receipt_date), '[0-9]{8}')
                        THEN CAST(try_strptime(trim(receipt_date), '%Y%m%d') AS DATE) END FROM receipts
    UNION ALL
    SELECT 'issues' AS table_name, NULL, CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{8}')
                        THEN CAST(try_strptime(trim(issue_date), '%Y%m%d') AS DATE) END FROM issues
    UNION ALL
    SELECT 'part_master' AS table_name, true, CAST(NULL AS DATE) FROM part_master
    UNION ALL
    SELECT 'part_catalog' AS table_name, true, CAST(NULL AS DATE) FROM part_catalog
    UNION ALL
    SELECT 'part_stock_current' AS table_name, true, CAST(NULL AS DATE) FROM part_stock_current
    UNION ALL
    SELECT 'models' AS table_name, true, CAST(NULL AS DATE) FROM models
    UNION ALL
    SELECT 'stock_balance' AS table_name, trim(ym) = '202603', CAST(NULL AS DATE) FROM stock_balance
    UNION ALL
    SELECT 'assortments' AS table_name, NULL, CAST(assort_ts AS DATE) FROM assortments
    UNION ALL
    SELECT 'deliveries' AS table_name, NULL, CAST(delivery_ts AS DATE) FROM deliveries
    UNION ALL
    SELECT 'transfers' AS table_name, NULL, CAST(received_ts AS DATE) FROM transfers
),
judged AS (
    SELECT table_name, day,
           coalesce(of_run, day BETWEEN DATE '2026-03-01' AND DATE '2026-03-20', false) AS of_run
    FROM states
)
SELECT table_name, count(*) AS "rows", count(CASE WHEN of_run THEN 1 END) AS run_rows,
       max(CASE WHEN of_run THEN day END) AS last_day, coalesce(bool_or(of_run), false) AS ready
FROM judged GROUP BY table_name
