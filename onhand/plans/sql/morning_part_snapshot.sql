-- The part snapshot rows written for 2026-03-20 (run at 06:00).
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
totals AS (
    SELECT part_no, cm,
           sum(CASE WHEN source = 'receipt' THEN qty END) AS received,
           sum(CASE WHEN source = 'issue' AND ledger = 'main' THEN qty END) AS issued,
           sum(CASE WHEN source = 'issue' AND ledger = 'main' AND reject_flag = 'R' THEN -qty END)
               AS rej_in,
           sum(CASE WHEN source = 'receipt' AND qty < 0 THEN -qty END) AS rej_out
    FROM mtd GROUP BY part_no, cm
),
opening AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm, min(division) AS division,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty,
           sum(opening_reject_qty) AS opening_reject
    FROM part_opening
    WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(part_no), trim(cm)
),
pb AS (
    SELECT o.part_no, o.cm, o.division,
           CAST(o.opening_qty AS DECIMAL(28, 4)) AS opening_qty,
           CAST(coalesce(t.received, 0) AS DECIMAL(28, 4)) AS received_qty,
           CAST(coalesce(t.issued, 0) AS DECIMAL(28, 4)) AS issued_qty,
           CAST(o.opening_qty + coalesce(t.received, 0) - coalesce(t.issued, 0)
                AS DECIMAL(28, 4)) AS balance_qty,
           CAST(coalesce(o.opening_reject, 0) + coalesce(t.rej_in, 0) - coalesce(t.rej_out, 0)
                AS DECIMAL(28, 4)) AS reject_qty
    FROM opening o LEFT JOIN totals t ON o.part_no = t.part_no AND o.cm = t.cm
),
candidates AS (
    SELECT trim(c.part_no) AS part_no, trim(e.division) AS division,
           trim(e.supplier_code) AS code, e.share
    FROM (SELECT part_no, unnest(suppliers) AS e FROM part_catalog) c
    WHERE e.valid_from <= DATE '2026-03-20' AND e.valid_to > DATE '2026-03-20'
),
ranked AS (
    SELECT part_no, division, code,
           row_number() OVER (PARTITION BY part_no, division
                              ORDER BY share DESC NULLS LAST, code) AS rn
    FROM candidates
),
best AS (SELECT part_no, division, code FROM ranked WHERE rn = 1),
directory AS (
    SELECT trim(e.division) AS division, trim(e.supplier_code) AS supplier_code,
           min(trim(e.supplier_name)) AS supplier_name
    FROM (SELECT unnest(suppliers) AS e FROM part_catalog)
    WHERE trim(e.supplier_code) <> ''
    GROUP BY 1, 2
),
sup AS (
    SELECT pb.part_no, pb.cm, pb.division, b.code AS supplier_code, d.supplier_name
    FROM pb
    LEFT JOIN best b ON b.part_no = pb.part_no AND b.division = pb.division
    LEFT JOIN directory d ON d.division = pb.division AND d.supplier_code = b.code
)
SELECT DATE '2026-03-20' AS snapshot_date, pb.part_no, pb.cm,
       coalesce(s.supplier_code, '') AS supplier_code,
       CAST(coalesce(pb.balance_qty, 0) AS DECIMAL(28, 4)) AS stock_qty, '999' AS revision,
       CAST(TIMESTAMP '2026-03-20 06:00:00' AS TIMESTAMP) AS inserted_ts
FROM pb LEFT JOIN sup s ON s.part_no = pb.part_no AND s.cm = pb.cm
