-- Rejected stock per part and store on 2026-03-20.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, receipt_date AS date_text, part_no, cm,
           warehouse, qty, CAST(NULL AS VARCHAR) AS reject_flag, CAST(NULL AS VARCHAR) AS ledger,
           entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, issue_date, part_no, cm, warehouse, qty, reject_flag,
           ledger, entry_ts
    FROM issues
),
typed AS (
    SELECT source, entry_id,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{8}')
                THEN CAST(try_strptime(trim(date_text), '%Y%m%d') AS DATE) END AS d,
           trim(part_no) AS part_no, trim(cm) AS cm, trim(warehouse) AS warehouse, qty,
           trim(reject_flag) AS reject_flag, ledger, entry_ts
    FROM lines
),
mtd AS (
    SELECT * FROM typed
    WHERE d BETWEEN DATE '2026-03-01' AND DATE '2026-03-20' AND part_no <> '' AND cm IS NOT NULL
),
moves AS (
    SELECT part_no, cm, warehouse, 0 AS held, 0 AS back, -qty AS sent
    FROM mtd WHERE source = 'receipt' AND qty < 0
    UNION ALL
    SELECT part_no, cm, warehouse, 0, -qty, 0
    FROM mtd WHERE source = 'issue' AND ledger = 'main' AND reject_flag = 'R'
    UNION ALL
    SELECT trim(part_no), trim(cm), trim(warehouse), opening_reject_qty, 0, 0
    FROM warehouse_reject_opening
    WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
)
SELECT part_no, cm, warehouse,
       CAST(coalesce(sum(held), 0) AS DECIMAL(28, 4)) AS opening_reject_qty,
       CAST(coalesce(sum(back), 0) AS DECIMAL(28, 4)) AS reject_in_qty,
       CAST(coalesce(sum(sent), 0) AS DECIMAL(28, 4)) AS reject_out_qty,
       CAST(coalesce(sum(held), 0) + coalesce(sum(back), 0) - coalesce(sum(sent), 0)
            AS DECIMAL(28, 4)) AS reject_qty
FROM moves WHERE warehouse <> ''
GROUP BY part_no, cm, warehouse
