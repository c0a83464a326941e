-- Ledger lines of at least 20 times the median quantity of their source and part.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, trim(receipt_date) AS t, trim(part_no) AS part_no,
           trim(cm) AS cm, trim(warehouse) AS warehouse, qty
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, trim(issue_date), trim(part_no), trim(cm), trim(warehouse), qty
    FROM issues
),
kept AS (
    SELECT *, CAST(try_strptime(t, '%Y%m%d') AS DATE) AS movement_date
    FROM lines WHERE regexp_full_match(t, '[0-9]{8}') AND part_no <> '' AND cm IS NOT NULL AND qty <> 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, part_no, cm ORDER BY abs(qty)) AS r,
           count(*) OVER (PARTITION BY source, part_no, cm) AS n
    FROM kept WHERE movement_date IS NOT NULL
),
usual AS (
    SELECT source, part_no, cm, CAST(sum(abs(qty)) * 10 / count(*) AS DECIMAL(28, 4)) / 10 AS usual
    FROM ranked WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
)
SELECT source, entry_id, movement_date, part_no, cm, warehouse, qty,
       CAST(usual AS DECIMAL(28, 5)) AS usual_qty
FROM ranked JOIN usual USING (source, part_no, cm) WHERE abs(qty) >= 20 * usual
