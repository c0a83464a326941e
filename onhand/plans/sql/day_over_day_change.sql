-- Parts whose balance on 2026-03-20 differs from 2026-03-19, with the change.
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
),
bal AS (
    SELECT o.part_no, o.cm,
           o.opening_qty + coalesce(sum(CASE WHEN v.d BETWEEN DATE '2026-03-01'
                                                        AND DATE '2026-03-19' THEN v.net END), 0)
               AS prev,
           o.opening_qty + coalesce(sum(CASE WHEN v.d BETWEEN DATE '2026-03-01'
                                                        AND DATE '2026-03-20' THEN v.net END), 0)
               AS now
    FROM openings o LEFT JOIN valid v ON v.part_no = o.part_no AND v.cm = o.cm
    WHERE o.ym = '202603'
    GROUP BY o.part_no, o.cm, o.opening_qty
)
SELECT part_no, cm, CAST(prev AS DECIMAL(28, 4)) AS balance_prev,
       CAST(now AS DECIMAL(28, 4)) AS balance_now,
       CAST(now - prev AS DECIMAL(28, 4)) AS change
FROM bal WHERE prev IS DISTINCT FROM now
