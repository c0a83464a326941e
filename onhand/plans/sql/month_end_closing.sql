-- Closing stock per part for February 2026: opening + every line dated in the month.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, receipt_date AS date_text, part_no, cm, qty,
           CAST(NULL AS VARCHAR) AS ledger, entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, issue_date, part_no, cm, qty, ledger, entry_ts FROM issues
),
valid AS (
    SELECT source, entry_id, trim(part_no) AS part_no, trim(cm) AS cm, entry_ts,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{8}')
                THEN CAST(try_strptime(trim(date_text), '%Y%m%d') AS DATE) END AS d,
           CASE WHEN source = 'receipt' THEN qty
                WHEN source = 'issue' AND ledger = 'main' THEN -qty END AS net
    FROM lines WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
openings AS (
    SELECT trim(ym) AS ym, trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(ym), trim(part_no), trim(cm)
)
SELECT o.part_no, o.cm, '202602' AS ym,
       CAST(o.opening_qty + coalesce((SELECT sum(v.net) FROM valid v
                                      WHERE v.part_no = o.part_no AND v.cm = o.cm
                                        AND v.d BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'),
                                     0) AS DECIMAL(28, 4)) AS closing_qty
FROM openings o WHERE o.ym = '202602'
