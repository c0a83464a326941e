-- The 30-column morning stock report for 2026-03-20.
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
),
piv AS (
SELECT part_no, cm,
       max(CASE WHEN warehouse = 'QC' THEN balance_qty END) AS qc_qty,
       max(CASE WHEN warehouse = 'W1' THEN balance_qty END) AS w1_qty,
       max(CASE WHEN warehouse = 'W2' THEN balance_qty END) AS w2_qty,
       max(CASE WHEN warehouse = 'W3' THEN balance_qty END) AS w3_qty,
       max(CASE WHEN warehouse = 'WA' THEN balance_qty END) AS wa_qty,
       max(CASE WHEN warehouse = 'WB' THEN balance_qty END) AS wb_qty,
       max(CASE WHEN warehouse = 'WC' THEN balance_qty END) AS wc_qty,
       max(CASE WHEN warehouse = 'WD' THEN balance_qty END) AS wd_qty,
       max(CASE WHEN warehouse = 'WE' THEN balance_qty END) AS we_qty
FROM wb GROUP BY part_no, cm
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
),
master AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm, trim(disposal_code) AS code,
           trim(stop_date) AS stop, location_1, location_2, location_3, location_4,
           location_5, location_6, location_7, location_8
    FROM part_master WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
units AS (
    SELECT DISTINCT trim(c.part_no) AS part_no, u.unit
    FROM (SELECT part_no, unnest(units) AS u FROM part_catalog) c
    WHERE u.valid_from <= DATE '2026-03-01' AND u.valid_to > DATE '2026-03-20'
      AND u.state_flag IS NOT NULL AND u.state_flag <> '2'
),
cat AS (SELECT trim(part_no) AS part_no, description FROM part_catalog)
SELECT DATE '2026-03-20' AS run_date, pb.part_no, pb.cm,
       CASE WHEN m.code = '1' THEN 'OBSOLETE'
            WHEN m.code = '2' THEN 'DEAD STOCK'
            WHEN m.code = '3' AND m.stop <> '' AND m.stop <= '20260320' THEN 'NOT USE ' || m.stop
            ELSE ' ' END AS part_status,
       pb.opening_qty, pb.received_qty, pb.issued_qty, pb.balance_qty, pb.reject_qty,
       p.qc_qty, p.w1_qty, p.w2_qty, p.w3_qty, p.wa_qty, p.wb_qty, p.wc_qty, p.wd_qty, p.we_qty,
       u.unit, c.description, s.supplier_code, s.supplier_name,
       m.location_1, m.location_2, m.location_3, m.location_4,
       m.location_5, m.location_6, m.location_7, m.location_8
FROM pb
LEFT JOIN piv p ON p.part_no = pb.part_no AND p.cm = pb.cm
LEFT JOIN master m ON m.part_no = pb.part_no AND m.cm = pb.cm
LEFT JOIN units u ON u.part_no = pb.part_no
LEFT JOIN cat c ON c.part_no = pb.part_no
LEFT JOIN sup s ON s.part_no = pb.part_no AND s.cm = pb.cm
