-- Rejected stock per part on 2026-03-20: opening rejects + rejects returned - rejects sent back.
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
opening AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm, sum(opening_reject_qty) AS opening_reject
    FROM part_opening
    WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(part_no), trim(cm)
),
rej AS (
    SELECT part_no, cm,
           sum(CASE WHEN source = 'issue' AND ledger = 'main' AND reject_flag = 'R' THEN -qty END)
               AS rej_in,
           sum(CASE WHEN source = 'receipt' AND qty < 0 THEN -qty END) AS rej_out
    FROM mtd GROUP BY part_no, cm
)
SELECT o.part_no, o.cm,
       CAST(coalesce(o.opening_reject, 0) AS DECIMAL(28, 4)) AS opening_reject_qty,
       CAST(coalesce(r.rej_in, 0) AS DECIMAL(28, 4)) AS reject_in_qty,
       CAST(coalesce(r.rej_out, 0) AS DECIMAL(28, 4)) AS reject_out_qty,
       CAST(coalesce(o.opening_reject, 0) + coalesce(r.rej_in, 0) - coalesce(r.rej_out, 0)
            AS DECIMAL(28, 4)) AS reject_qty
FROM opening o LEFT JOIN rej r ON o.part_no = r.part_no AND o.cm = r.cm
