-- Parts holding stock on 2026-03-20 although the master marks them obsolete, dead or stopped.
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
master AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm, trim(disposal_code) AS code,
           trim(stop_date) AS stop
    FROM part_master WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
status AS (
    SELECT pb.*, CASE WHEN m.code = '1' THEN 'OBSOLETE'
                      WHEN m.code = '2' THEN 'DEAD STOCK'
                      WHEN m.code = '3' AND m.stop <> '' AND m.stop <= '20260320'
                          THEN 'NOT USE ' || m.stop
                      ELSE ' ' END AS part_status
    FROM pb LEFT JOIN master m ON pb.part_no = m.part_no AND pb.cm = m.cm
)
SELECT part_no, cm, part_status, balance_qty, reject_qty FROM status
WHERE part_status <> ' ' AND balance_qty > 0
