-- Stock per part and store on 2026-03-20, both issue ledgers counted.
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
store_opening AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm, trim(warehouse) AS warehouse,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM warehouse_opening
    WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
      AND trim(warehouse) <> ''
    GROUP BY trim(part_no), trim(cm), trim(warehouse)
),
moves AS (
    SELECT part_no, cm, warehouse,
           sum(CASE WHEN source = 'receipt' THEN qty END) AS received,
           sum(CASE WHEN source = 'issue' THEN qty END) AS issued
    FROM mtd GROUP BY part_no, cm, warehouse
),
wb AS (
    SELECT s.part_no, s.cm, s.warehouse,
           CAST(s.opening_qty AS DECIMAL(28, 4)) AS opening_qty,
           CAST(coalesce(m.received, 0) AS DECIMAL(28, 4)) AS received_qty,
           CAST(coalesce(m.issued, 0) AS DECIMAL(28, 4)) AS issued_qty,
           CAST(s.opening_qty + coalesce(m.received, 0) - coalesce(m.issued, 0)
                AS DECIMAL(28, 4)) AS balance_qty
    FROM store_opening s
    LEFT JOIN moves m ON s.part_no = m.part_no AND s.cm = m.cm AND s.warehouse = m.warehouse
)
SELECT * FROM wb
